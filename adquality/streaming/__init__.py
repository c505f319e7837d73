"""Structured Streaming jobs: live rules, CTR, joins, stateful rule, ingest and archive."""
