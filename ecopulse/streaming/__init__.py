"""Structured Streaming jobs that keep reports current while raw rows arrive.

Every job reads a folder of raw Parquet files as a stream with the declared
schema, keeps its progress and operator state in a checkpoint folder, and
writes through idempotent sinks, so a restart after a stop neither loses nor
repeats rows.  Event-time watermarks bound the state: rows arrive up to 20
days late, so state is kept for 21 days of event time.
"""
