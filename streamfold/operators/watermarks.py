"""Watermarks per source partition and late-row detection.

A watermark is the largest event time seen so far on a source partition minus
a fixed delay. Rows arrive in offset order, so "seen so far" is a running max
along offsets: computed with the chunked prefix scan, never with one window
holding a whole partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamfold.operators.scan import running_aggregate

DEFAULT_CHUNK_OFFSETS = 1 << 20


def _offset_chunk(offset: str, chunk_offsets: int) -> Column:
    return F.floor(F.col(offset) / F.lit(chunk_offsets))


def running_event_max(df: DataFrame, ts_ms: Column, out: str, partition: str = "kafka_partition",
                      offset: str = "kafka_offset", include_current: bool = True,
                      chunk_offsets: int = DEFAULT_CHUNK_OFFSETS) -> DataFrame:
    """Largest ``ts_ms`` along each source partition up to each row (ms)."""
    return running_aggregate(df, [partition], [F.col(offset)], ts_ms, out, agg="max",
                             chunk=_offset_chunk(offset, chunk_offsets),
                             include_current=include_current)


def with_partition_watermark(df: DataFrame, ts: str = "timestamp", delay_ms: int = 5000,
                             out: str = "watermark", include_current: bool = True,
                             partition: str = "kafka_partition", offset: str = "kafka_offset",
                             chunk_offsets: int = DEFAULT_CHUNK_OFFSETS) -> DataFrame:
    """Add the watermark (as a timestamp) after (or, if not ``include_current``, before) each row."""
    d = running_event_max(df, F.col(ts), "__max_ts", partition, offset, include_current,
                          chunk_offsets)
    return (d.withColumn(out, F.timestamp_millis(F.col("__max_ts") - F.lit(delay_ms)))
            .drop("__max_ts"))


def with_marker_watermark(df: DataFrame, is_marker: Column, ts: str = "timestamp",
                          out: str = "watermark", partition: str = "kafka_partition",
                          offset: str = "kafka_offset",
                          chunk_offsets: int = DEFAULT_CHUNK_OFFSETS) -> DataFrame:
    """Watermark advanced only by marker rows: largest marker time up to each row."""
    d = running_event_max(df, F.when(is_marker, F.col(ts)), "__max_ts", partition, offset,
                          True, chunk_offsets)
    return d.withColumn(out, F.timestamp_millis("__max_ts")).drop("__max_ts")


def flag_late(df: DataFrame, ts: str = "timestamp", size_ms: int = 60000, delay_ms: int = 5000,
              lateness_ms: int = 0, out: str = "is_late", partition: str = "kafka_partition",
              offset: str = "kafka_offset",
              chunk_offsets: int = DEFAULT_CHUNK_OFFSETS) -> DataFrame:
    """Flag rows whose window (end + lateness) is at or before the watermark seen before them.

    The first row of a partition has no watermark and is never late.
    """
    d = running_event_max(df, F.col(ts), "__prev_max", partition, offset, False, chunk_offsets)
    window_end = F.col(ts) - F.pmod(F.col(ts), F.lit(size_ms)) + F.lit(size_ms)
    late = (window_end + F.lit(lateness_ms)) <= (F.col("__prev_max") - F.lit(delay_ms))
    return d.withColumn(out, F.coalesce(late, F.lit(False))).drop("__prev_max")
