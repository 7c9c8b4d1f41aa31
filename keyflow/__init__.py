"""keyflow: keyed event-stream processing on Spark.

Topics are Parquet (or Kafka) datasets in a common envelope
``partition INT, offset BIGINT, ts TIMESTAMP, key, value``.  Every operator is a
plain ``DataFrame -> DataFrame`` function, so the same code serves batch
replays and Structured Streaming queries, and Catalyst sees the whole plan.
"""

__all__ = ["session"]
