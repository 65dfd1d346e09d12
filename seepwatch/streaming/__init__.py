"""Structured Streaming versions of the jobs.

Each function takes streaming DataFrames and a folder, and returns a `LiveTable`. None sets a
watermark: records can arrive days late or be redelivered at any time, and a watermark would drop
late records and double-count duplicates. State therefore keeps one small entry per key indefinitely
and never holds raw values. `build_session` uses the RocksDB state store, so it can exceed memory.
"""
