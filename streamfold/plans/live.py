"""Live jobs on the page, metric and payment streams, each with the function that reads its result.

A job is a writer: start it with any trigger, and again with the same folders to
resume. The results don't depend on how the input is cut into batches.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from streamfold.operators.windows import event_time
from streamfold.plans.patterns import FRAUD_PATTERNS_SQL, MINUTE_MS, distinct_payments, fraud_candidates, risky_payments
from streamfold.streaming.folds import corrected, forward_means, read_corrected, read_means, read_window_counts, window_counts
from streamfold.streaming.sinks import write_once

HOUR_MS = 60 * MINUTE_MS


def _window(size_ms: int) -> list:
    return [event_time("window_start").alias("window_start"), event_time(F.col("window_start") + size_ms).alias("window_end")]


def late_updates(pages: DataFrame, partitions: int, path: str, checkpoint: str) -> DataStreamWriter:
    """Publish each minute's page views when it ends, and again for each batch with rows up to ten minutes late."""
    return window_counts(pages, partitions, MINUTE_MS, 5000, 10 * MINUTE_MS, path, checkpoint)


def read_late_updates(spark: SparkSession, path: str) -> DataFrame:
    """Views of each minute: those on time, those late, and both."""
    counts = read_window_counts(spark, path).withColumn("views", F.col("first_views") + F.col("late_views"))
    return counts.filter("views > 0").select(*_window(MINUTE_MS), "first_views", "late_views", "views")


LATE_UPDATES_SQL = """
WITH w AS (
  SELECT timestamp - timestamp % 60000 AS s, timestamp - timestamp % 60000 + 60000 - (
    max(timestamp) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000) AS left_ms
  FROM page_access
)
SELECT epoch_ms(s) AS window_start, epoch_ms(s + 60000) AS window_end, count(*) FILTER (left_ms IS NULL OR left_ms > 0) AS first_views,
       count(*) FILTER (left_ms <= 0) AS late_views, count(*) AS views
FROM w WHERE left_ms IS NULL OR left_ms > -600000 GROUP BY s
"""


def early_counts(pages: DataFrame, partitions: int, path: str, checkpoint: str) -> DataStreamWriter:
    """Emit the views of each hour so far with every batch, from rows that their own partition's watermark admits."""
    return window_counts(pages, partitions, HOUR_MS, 5000, 0, path, checkpoint, early=True)


def read_early_finals(spark: SparkSession, path: str) -> DataFrame:
    """The last emitted count of each hour, and its rows that came too late to count."""
    return read_window_counts(spark, path).select(*_window(HOUR_MS), F.col("first_views").alias("views"), "late_rows")


EARLY_FINALS_SQL = """
WITH w AS (
  SELECT timestamp - timestamp % 3600000 AS s, timestamp - timestamp % 3600000 + 3600000 <= (
    max(timestamp) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000) AS late
  FROM page_access
)
SELECT epoch_ms(s) AS window_start, epoch_ms(s + 3600000) AS window_end, count(*) FILTER (late IS NOT TRUE) AS views,
       count(*) FILTER (late) AS late_rows
FROM w GROUP BY s
"""


def metric_means(readings: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """One-minute means per host and metric, of readings newer than all earlier ones of their host."""
    return forward_means(readings, MINUTE_MS, path, checkpoint)


def read_metric_means(spark: SparkSession, path: str) -> DataFrame:
    return read_means(spark, path).select("host", "metric_name", *_window(MINUTE_MS), "avg_value", "readings")


METRIC_MEANS_SQL = """
WITH w AS (
  SELECT *, max(timestamp) OVER (PARTITION BY host ORDER BY kafka_partition, kafka_offset
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
  FROM server_metrics
)
SELECT host, metric_name, epoch_ms(timestamp - timestamp % 60000) AS window_start,
       epoch_ms(timestamp - timestamp % 60000 + 60000) AS window_end, avg(value) AS avg_value, count(*) AS readings
FROM w WHERE earlier IS NULL OR timestamp > earlier GROUP BY ALL
"""


# ------------------------------------------------------------ changelog of running counts

CHANGES = "kafka_partition int, kafka_offset long, change string, user_id string, views long"


def _count_changes(group, frames, state):
    """Continue the counts of a group of users over the rows of one batch, in offset order."""
    rows = pd.concat(list(frames), ignore_index=True).sort_values(["kafka_partition", "kafka_offset"], ignore_index=True)
    counts = dict(zip(*state.get)) if state.exists else {}
    before = rows["user_id"].map(counts).fillna(0).astype("int64")
    new = rows.assign(change="+U", views=before + rows.groupby("user_id").cumcount() + 1)
    new.loc[new["views"] == 1, "change"] = "+I"
    old = new[new["views"] > 1].assign(change="-U", views=lambda d: d["views"] - 1)
    counts.update(new.groupby("user_id")["views"].max().items())
    state.update((list(counts), [int(n) for n in counts.values()]))
    yield pd.concat([old, new]).sort_index(kind="stable")[["kafka_partition", "kafka_offset", "change", "user_id", "views"]]


def user_changelog(pages: DataFrame, path: str, checkpoint: str, groups: int = 256) -> DataStreamWriter:
    """Page views per user as a changelog: each view retracts the user's old count and adds the new one.

    The count is the only state of a user. Users are counted in ``groups``, one Python call per group and
    batch; a checkpoint belongs to one number of groups. Rows of one user must reach the
    stream in the order of their offsets, as they do within a topic partition.
    """
    views = (pages.filter(F.col("user_id").isNotNull())
             .select(F.pmod(F.xxhash64("user_id"), F.lit(groups)).alias("group"), "kafka_partition", "kafka_offset", "user_id"))
    changes = views.groupBy("group").applyInPandasWithState(_count_changes, CHANGES, "users array<string>, views array<long>", "append", "NoTimeout")
    return write_once(changes, path, checkpoint)


USER_CHANGELOG_SQL = """
WITH c AS (
  SELECT kafka_partition, kafka_offset, user_id, row_number() OVER (PARTITION BY user_id ORDER BY kafka_partition, kafka_offset) AS n
  FROM page_access WHERE user_id IS NOT NULL
)
SELECT kafka_partition, kafka_offset, CASE WHEN n = 1 THEN '+I' ELSE '+U' END AS change, user_id, n AS views FROM c
UNION ALL SELECT kafka_partition, kafka_offset, '-U', user_id, n - 1 FROM c WHERE n > 1
"""


# ------------------------------------------------------------ payments that late ones correct

RISK = ("user_id string, slot long, due long, transaction_id string, risk_type string, risk_level string, score double, "
        "amount double, event_time timestamp")


def _risk_events(payments: DataFrame) -> DataFrame:
    return risky_payments(distinct_payments(payments)).select(
        "user_id", F.lit(0).cast("long").alias("slot"), F.lit(None).cast("long").alias("due"), "transaction_id",
        F.lit("SUSPICIOUS").alias("risk_type"), F.col("level").alias("risk_level"), "score", "amount", event_time("timestamp").alias("event_time"))


def risk_events(payments: DataFrame, path: str, checkpoint: str, parts: int = 32) -> DataStreamWriter:
    """Write medium and high risks as payments arrive; a late payment corrects all later scores of its user.

    Users are stored in ``parts`` groups, of which a batch reads those that it touches.
    """
    return corrected(payments, "user_id", F.lit(0).cast("long"), 0, F.pmod(F.xxhash64("user_id"), F.lit(parts)), _risk_events, RISK,
                     path, checkpoint)


def read_risk_events(spark: SparkSession, path: str) -> DataFrame:
    return read_corrected(spark, path, "user_id").select("transaction_id", "user_id", "risk_type", "risk_level", "score", "amount", "event_time")


RISK_EVENTS_SQL = """
WITH p AS (SELECT DISTINCT * FROM txn_events WHERE amount IS NOT NULL),
d AS (
  SELECT *, row_number() OVER w AS n, avg(amount) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mean,
         timestamp - lag(timestamp) OVER w AS gap,
         row_number() OVER (PARTITION BY user_id, coalesce(city, 'unknown') ORDER BY timestamp, transaction_id) = 1 AS new_city
  FROM p WINDOW w AS (PARTITION BY user_id ORDER BY timestamp, transaction_id)
),
s AS (
  SELECT *, least(greatest(CASE WHEN n > 1 THEN least(40.0, 20.0 * (amount / greatest(mean, 1.0) - 1)) ELSE 0.0 END
                           + CASE WHEN gap < 60000 THEN 30.0 WHEN gap < 300000 THEN 15.0 ELSE 0.0 END
                           + CASE WHEN n > 3 AND new_city THEN 30.0 ELSE 0.0 END, 0.0), 100.0) AS score
  FROM d
)
SELECT transaction_id, user_id, 'SUSPICIOUS' AS risk_type, CASE WHEN score >= 80 THEN 'HIGH' ELSE 'MEDIUM' END AS risk_level, score, amount,
       epoch_ms(timestamp) AS event_time
FROM s WHERE score >= 50
"""

PATTERN_MS = 5 * MINUTE_MS
PATTERN = ("user_id string, slot long, due long, start_transaction_id string, kind string, risk string, detect_time timestamp, amount double, "
           "transaction_ids array<string>")


def _fraud_matches(payments: DataFrame) -> DataFrame:
    pays = distinct_payments(payments)
    starts = pays.select(F.col("transaction_id").alias("start_transaction_id"), "slot")
    found = fraud_candidates(pays.drop("slot"), within_ms=PATTERN_MS).join(starts, "start_transaction_id")
    due = F.when(F.col("kind") == "SUSPICIOUS", F.unix_millis("detect_time"))
    return found.select("user_id", "slot", due.alias("due"), "start_transaction_id", "kind", "risk", "detect_time", "amount", "transaction_ids")


def fraud_matches(payments: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """Report small payments followed by a large one at once, and started patterns when their five minutes are over.

    Starts whose time isn't over wait in the state. A late payment changes only
    patterns that begin within five minutes before it, so a batch reads only the stored hours around its own rows.
    """
    return corrected(payments, "user_id", F.floor(F.col("timestamp") / PATTERN_MS), 1, F.floor(F.col("slot") * PATTERN_MS / HOUR_MS),
                     _fraud_matches, PATTERN, path, checkpoint)


def read_fraud_matches(spark: SparkSession, path: str, kind: str | None = None, open_starts: bool = False) -> DataFrame:
    """Matches as they stand: ``FRAUD``, the side output of timed-out starts (``SUSPICIOUS``), or both, with ``open_starts`` if wanted."""
    found = read_corrected(spark, path, "user_id", waiting=open_starts)
    found = found if kind is None else found.filter(F.col("kind") == kind)
    return found.select("start_transaction_id", "user_id", "kind", "risk", "detect_time", "amount", "transaction_ids")


FRAUD_MATCHES_SQL = f"""
SELECT start_transaction_id, user_id, kind, risk, detect_time, amount, transaction_ids FROM ({FRAUD_PATTERNS_SQL})
"""


# ------------------------------------------------------------ visitors who fall idle

IDLE_MS = 30 * MINUTE_MS
IDLE = "user_id string, slot long, due long, span_start long, last_view long, views long"


def _view_pieces(pages: DataFrame) -> DataFrame:
    """Views by visitor and half hour: so close together that they belong to one span."""
    return (pages.filter(F.col("user_id").isNotNull()).groupBy("user_id", F.floor(F.col("timestamp") / IDLE_MS).alias("piece"))
            .agg(F.min("timestamp").alias("span_start"), F.max("timestamp").alias("last_view"), F.count(F.lit(1)).alias("views"))
            .drop("piece"))


def _idle_spans(pieces: DataFrame) -> DataFrame:
    """Join pieces that are at most half an hour apart; a visitor has at most one per half hour and batch."""
    by_start = Window.partitionBy("user_id").orderBy("span_start")
    seen = F.max("last_view").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    spans = (pieces.withColumn("new", F.coalesce((F.col("span_start") - seen > IDLE_MS).cast("int"), F.lit(1)))
             .withColumn("span", F.sum("new").over(by_start)).groupBy("user_id", "span")
             .agg(F.min("span_start").alias("span_start"), F.max("last_view").alias("last_view"), F.sum("views").alias("views")))
    return spans.select("user_id", F.lit(0).cast("long").alias("slot"), (F.col("last_view") + IDLE_MS + 1).alias("due"),
                        "span_start", "last_view", "views")


def idle_notices(pages: DataFrame, path: str, checkpoint: str, parts: int = 32) -> DataStreamWriter:
    """Give notice of each visitor without a page view for half an hour of event time, with the views before.

    However late a view comes, it counts: it can prolong a span or join two, and the visitor's notices are then
    written anew. Visitors are stored in ``parts`` groups as one row per half hour with views, not as single views.
    """
    views = pages.select("user_id", "timestamp")  # a batch is kept while it is used
    return corrected(views, "user_id", F.lit(0).cast("long"), 0, F.pmod(F.xxhash64("user_id"), F.lit(parts)), _idle_spans, IDLE,
                     path, checkpoint, pack=_view_pieces)


def read_idle_notices(spark: SparkSession, path: str) -> DataFrame:
    return read_corrected(spark, path, "user_id").select(
        "user_id", event_time(F.col("last_view") + IDLE_MS).alias("notice_time"), event_time("span_start").alias("span_start"),
        event_time("last_view").alias("last_view"), "views")


IDLE_NOTICES_SQL = """
WITH v AS (
  SELECT user_id, timestamp AS t, coalesce(timestamp - lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp) > 1800000, true) AS new
  FROM page_access WHERE user_id IS NOT NULL
),
s AS (SELECT *, sum(new::INT) OVER (PARTITION BY user_id ORDER BY t) AS span FROM v)
SELECT user_id, epoch_ms(max(t) + 1800000) AS notice_time, epoch_ms(min(t)) AS span_start, epoch_ms(max(t)) AS last_view, count(*) AS views
FROM s GROUP BY user_id, span HAVING max(t) + 1800000 < (SELECT max(timestamp) FROM page_access)
"""
