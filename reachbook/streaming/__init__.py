"""Structured Streaming jobs that incrementally update stored tables.

Calls can arrive weeks late and must all be counted, so no job uses a watermark. State bounded by
the number of hours or accounts is kept in Spark's state store. State that grows with the full
history is kept in the job's own Parquet tables, where a micro-batch reads only the affected data.
"""
