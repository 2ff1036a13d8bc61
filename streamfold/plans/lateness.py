"""Watermark and late-data jobs on the page stream, per source partition in offset order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.operators.watermarks import flag_late, with_marker_watermark, with_partition_watermark
from streamfold.operators.windows import event_time, tumbling
from streamfold.session import scratch_dir
from streamfold.sources.files import read_routes, write_routes
from streamfold.sources.tables import read_table


def event_time_watermark(spark: SparkSession, data_dir: str, delay_ms: int = 5000) -> DataFrame:
    """The watermark after each record: largest event time so far on its partition minus the delay."""
    pages = read_table(spark, data_dir, "page_access")
    return (with_partition_watermark(pages, "timestamp", delay_ms)
            .select("kafka_partition", "kafka_offset", "watermark"))


EVENT_TIME_WATERMARK_SQL = """
SELECT kafka_partition, kafka_offset,
       epoch_ms(max(timestamp) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 5000) AS watermark
FROM page_access
"""


def marker_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watermark advanced only by marker records (event time divisible by 3 ms)."""
    pages = read_table(spark, data_dir, "page_access")
    is_marker = F.col("timestamp") % 3 == 0
    return (with_marker_watermark(pages.withColumn("is_marker", is_marker), F.col("is_marker"))
            .select("kafka_partition", "kafka_offset", "is_marker", "watermark"))


MARKER_WATERMARK_SQL = """
SELECT kafka_partition, kafka_offset, timestamp % 3 = 0 AS is_marker,
       epoch_ms(max(CASE WHEN timestamp % 3 = 0 THEN timestamp END) OVER (
         PARTITION BY kafka_partition ORDER BY kafka_offset
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS watermark
FROM page_access
"""


def split_late(pages: DataFrame, size_ms: int = 60000, delay_ms: int = 5000) -> DataFrame:
    """Pages with ``is_late`` and their window start: late rows go to their own output."""
    return (flag_late(pages, "timestamp", size_ms, delay_ms)
            .withColumn("window_start", event_time(F.col("timestamp") - F.pmod("timestamp", F.lit(size_ms)))))


def split_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows too late for their 1-minute window (watermark delay 5 s), sent to the late output.

    One write splits the pages: on-time rows stay in the main output, late
    rows go to the late output, which is returned, read back.
    """
    flagged = split_late(read_table(spark, data_dir, "page_access")).select(
        "kafka_partition", "kafka_offset", "event_id", "timestamp", "window_start",
        F.when(F.col("is_late"), "late").otherwise("main").alias("output"))
    path = scratch_dir(spark, "late-split")
    write_routes(flagged, "output", path)
    return read_routes(spark, path, flagged, "output", ["late"]).drop("output")


SPLIT_LATE_ROWS_SQL = """
WITH w AS (
  SELECT *, max(timestamp) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS wm
  FROM page_access
)
SELECT kafka_partition, kafka_offset, event_id, timestamp, epoch_ms(timestamp - timestamp % 60000) AS window_start
FROM w WHERE timestamp - timestamp % 60000 + 60000 <= wm
"""


def allow_lateness_counts(spark: SparkSession, data_dir: str, delay_ms: int = 5000,
                          lateness_ms: int = 2) -> DataFrame:
    """1-minute view counts where a window accepts late rows for a grace period."""
    pages = read_table(spark, data_dir, "page_access")
    counted = flag_late(pages, "timestamp", 60000, delay_ms, lateness_ms).filter(~F.col("is_late"))
    return tumbling(counted.withColumn("event_time", event_time("timestamp")), [], "event_time", "1 minute",
                    [F.count(F.lit(1)).alias("views")])


ALLOW_LATENESS_COUNTS_SQL = """
WITH w AS (
  SELECT *, max(timestamp) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS wm
  FROM page_access
)
SELECT epoch_ms(timestamp - timestamp % 60000) AS window_start,
       epoch_ms(timestamp - timestamp % 60000 + 60000) AS window_end, count(*) AS views
FROM w WHERE wm IS NULL OR timestamp - timestamp % 60000 + 60000 + 2 > wm
GROUP BY ALL
"""
