"""quayside: land event streams as queryable tables with PySpark.

Encode rows as JSON messages, publish them to topics, archive topics byte for
byte to Parquet with checkpointed Structured Streaming, reconcile what was sent
with what landed, and decode and analyse the archive with DataFrames.
"""
