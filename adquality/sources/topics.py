"""Decoding raw topic records (Kafka-shaped rows) into typed click and display events.

A record's ``value`` is UTF-8 JSON text of one event. Parsing goes through
Spark's VARIANT type, so each field's JSON type can be checked without a
per-row Python parser: the decoder accepts strings and numbers, takes numbers
as their JSON text, and truncates a numeric ``timestamp`` toward zero to whole
epoch seconds. Records that fail are routed to a quarantine output with a
reason instead of stopping the job.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adquality.functions.columns import event_time
from adquality.schema import RECORD_ID, TOPIC_RECORD_SCHEMA, TOPIC_ROLES
from adquality.sources.captures import read_table

# The five event fields every record must carry.
EVENT_FIELDS = ["eventType", "uid", "timestamp", "ip", "impressionId"]
DECODED_COLUMNS = [*RECORD_ID, "role", *EVENT_FIELDS, "event_time"]
QUARANTINE_COLUMNS = [*RECORD_ID, "value", "reason"]

# Quarantine reasons, in the order they are tested; the first that applies wins.
MALFORMED = "malformed"
MISSING_FIELD = "missing_field"
BAD_TIMESTAMP = "bad_timestamp"

# Ends the list in which a value is parsed; any number that no value brings along.
LIST_END = 7_340_129_986_541_237

# Variant type names of JSON numbers.
_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_FLOAT_TYPES = ["FLOAT", "DOUBLE"]


def read_topic_records(spark: SparkSession, folder: str, name: str = "ad_topic_records") -> DataFrame:
    return read_table(spark, folder, name, TOPIC_RECORD_SCHEMA)


def role_of(topic: Column) -> Column:
    """``click`` for the clicks topic, ``display`` for the displays topic."""
    expr = None
    for name, role in TOPIC_ROLES.items():
        expr = (F.when(topic == name, role) if expr is None else expr.when(topic == name, role))
    return expr


def _json_kind(field: Column, type_name: Column) -> Column:
    """``missing``, ``null``, ``string``, ``number`` or ``other`` for a variant field and its type name."""
    number = type_name.isin(*_INTEGER_TYPES, *_FLOAT_TYPES) | type_name.startswith("DECIMAL")
    return (
        F.when(field.isNull(), "missing")
        .when(type_name == "VOID", "null")
        .when(type_name == "STRING", "string")
        .when(number, "number")
        .otherwise("other")
    )


def _parsed(records: DataFrame) -> DataFrame:
    """Adds the value text, whether it is a JSON object, and each field with its kind.

    The parser stops after one value, whatever stands behind it. So the value is
    parsed as the first of a list whose second entry is ``LIST_END``: only a value
    that is whole and alone leaves that entry in its place.
    """
    # An object may repeat a key; the last one counts.
    records.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    df = records.withColumn("_text", F.col("value").cast("string"))
    df = df.withColumn("_json", F.try_parse_json(F.concat(F.lit("["), F.col("_text"), F.lit(f",{LIST_END}]"))))
    alone = F.try_variant_get(F.col("_json"), "$[1]", "bigint") == LIST_END
    df = df.withColumn("_object", F.coalesce(alone & F.col("_text").rlike("^[ \\t\\r\\n]*\\{"), F.lit(False)))
    for name in EVENT_FIELDS:
        df = df.withColumn(f"_{name}", F.try_variant_get(F.col("_json"), f"$[0].{name}", "variant"))
    # Each field's type name is computed once, in its own projection, and read by every test below.
    df = df.select("*", *[F.schema_of_variant(F.col(f"_{n}")).alias(f"_type_{n}") for n in EVENT_FIELDS])
    return df.select("*", *[_json_kind(F.col(f"_{n}"), F.col(f"_type_{n}")).alias(f"_kind_{n}") for n in EVENT_FIELDS])


def _number_pattern(name: str) -> str:
    """Finds the digits of a number under ``name`` in an object, not in one inside it, down to three levels."""
    string = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
    inner = string
    for _ in range(3):
        inner = rf'{string}|[{{\[](?:[^"{{}}\[\]]++|{inner})*+[}}\]]'
    other = rf'{string}\s*+:\s*+(?:{inner}|[^"{{}}\[\],\s]++)\s*+,\s*+'
    return rf'^\s*+\{{\s*+(?:{other})*"{name}"\s*+:\s*+(-?[0-9][0-9.eE+-]*+)'


def _field_text(name: str) -> Column:
    """A JSON string as is, a number as its JSON text, anything else null.

    The parse keeps a number's value but not its digits, such as 7.50, so those are taken from the text.
    """
    value = F.try_variant_get(F.col(f"_{name}"), "$", "string")
    digits = F.regexp_extract("_text", _number_pattern(name), 1)
    kind = F.col(f"_kind_{name}")
    return F.when(kind == "string", value).when(kind == "number", F.when(digits != "", digits).otherwise(value))


def decode_records(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every record with its decoded fields, the columns to ``keep``, and ``reason`` (null when it decodes).

    ``reason`` is ``malformed`` when the value is null, empty, not JSON or not a
    JSON object; otherwise ``missing_field`` when one of the five fields is
    absent, JSON null or neither a string nor a number; otherwise
    ``bad_timestamp`` when ``timestamp`` is not a number (a quoted string, or a
    number beyond the epoch-second range).
    """
    df = _parsed(records)
    kinds = {name: F.col(f"_kind_{name}") for name in EVENT_FIELDS}
    missing = None
    for name in EVENT_FIELDS:
        bad = ~kinds[name].isin("string", "number")
        missing = bad if missing is None else (missing | bad)
    seconds = F.try_variant_get(F.col("_timestamp"), "$", "bigint")
    timestamp = F.when(kinds["timestamp"] == "number", seconds)
    reason = (
        F.when(~F.col("_object"), F.lit(MALFORMED))
        .when(missing, F.lit(MISSING_FIELD))
        .when(timestamp.isNull(), F.lit(BAD_TIMESTAMP))
    )
    out = df.select(
        *RECORD_ID,
        role_of(F.col("topic")).alias("role"),
        *[_field_text(name).alias(name) for name in EVENT_FIELDS if name != "timestamp"],
        timestamp.alias("timestamp"),
        F.col("_text").alias("value"),
        reason.alias("reason"),
        *keep,
    )
    out = out.withColumn("event_time", event_time("timestamp"))
    return observe_decoding(out)


def observe_decoding(decoded: DataFrame) -> DataFrame:
    """Attaches metrics counting decoded records and each quarantine reason.

    The metrics appear in the query's observed metrics (streaming progress
    included). The node also keeps later filters on ``reason`` above the
    decoding, so the JSON parse runs once per record instead of once per
    reference to it.
    """
    reason = F.col("reason")
    return decoded.observe(
        f"topic_decoding_{uuid.uuid4().hex[:8]}",
        F.count_if(reason.isNull()).alias("decoded"),
        *[F.count_if(reason == r).alias(r) for r in (MALFORMED, MISSING_FIELD, BAD_TIMESTAMP)],
    )


def decoded_events(decoded: DataFrame) -> DataFrame:
    """The records of ``decode_records`` that decode, as typed events."""
    return decoded.where(F.col("reason").isNull()).select(*DECODED_COLUMNS)


def quarantined(decoded: DataFrame) -> DataFrame:
    """The records of ``decode_records`` that fail, with the value text and the reason."""
    return decoded.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def decode_events(records: DataFrame) -> DataFrame:
    return decoded_events(decode_records(records))


def quarantine_records(records: DataFrame) -> DataFrame:
    return quarantined(decode_records(records))


def decode_envelope(records: DataFrame) -> DataFrame:
    """The older, schemaless reader: fields by name, event time from ``timestamp``.

    A record is kept when its value is a JSON object whose ``timestamp`` is a JSON
    number (truncated toward zero) or a string holding a decimal integer. The
    other fields are read by name and are null when missing, JSON null or not a
    string or number, so a record without ``uid`` or ``ip`` is still kept.
    """
    df = _parsed(records)
    field = F.col("_timestamp")
    kind = F.col("_kind_timestamp")
    as_text = F.try_variant_get(field, "$", "string")
    seconds = (
        F.when(kind == "number", F.try_variant_get(field, "$", "bigint"))
        .when((kind == "string") & as_text.rlike("^-?[0-9]+\\z"), as_text.try_cast("bigint"))
    )
    out = df.select(
        *RECORD_ID, "_object",
        *[_field_text(name).alias(name) for name in EVENT_FIELDS if name != "timestamp"],
        seconds.alias("timestamp"),
    ).observe(f"envelope_decoding_{uuid.uuid4().hex[:8]}", F.count_if(F.col("_object")).alias("objects"))
    out = out.where(F.col("_object")).where(F.col("timestamp").isNotNull()).withColumn("event_time", event_time("timestamp"))
    return out.select(*RECORD_ID, *EVENT_FIELDS, "event_time")
