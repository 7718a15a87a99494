"""Structured Streaming jobs that incrementally update tables as logs arrive.

Log lines can arrive days late or have timestamps years in the future, and none may be dropped. That
rules out watermarks, and without them Spark's state store would grow without bound. These jobs instead
keep their state in Parquet tables partitioned by day, to which each micro-batch appends its partial results.
"""
