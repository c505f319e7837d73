"""Readers for captures, topic records and the blocklist, and the topic decoders."""

from adquality.sources.captures import read_blocklist, read_capture, read_table, scan_capture
from adquality.sources.topics import decode_envelope, decode_records, read_topic_records

__all__ = [
    "decode_envelope",
    "decode_records",
    "read_blocklist",
    "read_capture",
    "read_table",
    "read_topic_records",
    "scan_capture",
]
