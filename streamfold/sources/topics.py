"""Topics: reading from a start offset or time, decoding payloads, publishing JSON messages.

``read_topic`` is the Kafka reader; a streaming checkpoint records progress,
not consumer-group offsets. ``records_from`` gives the same records from a
table that holds a topic's records with their ``kafka_*`` position columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topic(spark: SparkSession, bootstrap: str, topics: Sequence[str], start: str = "latest",
               start_time_ms: int | None = None, options: dict[str, str] | None = None) -> DataFrame:
    """A streaming read of one or more Kafka topics.

    ``start`` is ``earliest`` or ``latest``; ``start_time_ms`` starts every
    partition at the first record appended at or after that time instead.
    Rows carry ``key``, ``value``, ``topic``, ``partition``, ``offset`` and ``timestamp``.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap)
              .option("subscribe", ",".join(topics)))
    if start_time_ms is not None:
        reader = reader.option("startingTimestamp", str(start_time_ms))
    else:
        reader = reader.option("startingOffsets", start)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def write_topic(df: DataFrame, bootstrap: str, topic: str, checkpoint: str, key: str = "key",
                value: str = "value"):
    """Publish a stream of (key, value) rows to a Kafka topic."""
    return (df.select(F.col(key).cast("string").alias("key"), F.col(value).cast("string").alias("value"))
            .writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap).option("topic", topic)
            .option("checkpointLocation", checkpoint).start())


def records_from(records: DataFrame, start_ts: str | None = None) -> DataFrame:
    """Records appended at or after ``start_ts`` (all records when it is None).

    Append time never decreases along a partition's offsets, so the result is
    a suffix of every partition; the filter is pushed into the Parquet scan.
    """
    if start_ts is None:
        return records
    return records.filter(F.col("kafka_ts") >= F.to_timestamp(F.lit(start_ts)))
