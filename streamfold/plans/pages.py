"""Page-view jobs: dashboards, top pages, visitors, sessions, deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from streamfold.operators.aggregate import key_skew, observe_counts, salted_count
from streamfold.operators.dedup import dedup_bloom, dedup_hashed, dedup_ttl
from streamfold.operators.scan import running_aggregate
from streamfold.operators.windows import (distinct_count, event_time, ordered_sessions, rewindow, sliding,
                                          tumbling)
from streamfold.session import scratch_dir
from streamfold.sources.tables import read_stream, read_table, save_table
from streamfold.streaming.runner import run_available, use_rocksdb_state
from streamfold.streaming.sinks import latest_rows, store_updates
from streamfold.streaming.state import first_within, running_counts

HOUR_MS = 3_600_000
DEDUP_TTL_MS = 36 * HOUR_MS


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_access")


# ---------------------------------------------------------------- dashboard

def category_minute_stats(pages: DataFrame) -> DataFrame:
    """Views, distinct visitors and mean stay per category and 1-minute window.

    Mean stay is the sum of stays (null as 0) integer-divided by views,
    truncated toward zero. Works on batch and streaming frames; an existing
    ``event_time`` column (for example one carrying a watermark) is used as it is.
    """
    d = pages.filter(F.col("page_category").isNotNull())
    if "event_time" not in d.columns:
        d = d.withColumn("event_time", event_time("timestamp"))
    stats = tumbling(d, ["page_category"], "event_time", "1 minute", [
        F.count(F.lit(1)).alias("pv"),
        distinct_count(d, "user_id").alias("uv"),
        F.sum(F.coalesce(F.col("stay_duration"), F.lit(0))).alias("__stay"),
    ])
    return stats.select("window_start", "window_end", "page_category", F.col("pv").cast("bigint"),
                        F.col("uv").cast("bigint"), F.expr("__stay div pv").alias("avg_stay"))


STATS_KEYS = ["window_start", "window_end", "page_category"]


def live_page_view_stats(pages: DataFrame, path: str, checkpoint: str,
                         late_after: str | None = None) -> DataStreamWriter:
    """A writer keeping the dashboard of a page stream as a result table at ``path``.

    The per-category minute statistics run as a stateful aggregate in update
    mode; every firing stores the windows it changed, stamped with its batch
    id, so a restart from ``checkpoint`` neither loses nor double-counts
    rows. Without ``late_after`` every row counts however late, and state
    keeps every window; with it, a watermark that far behind the latest event
    time drops later rows and lets old windows leave state.
    """
    d = pages
    if late_after:
        d = d.withColumn("event_time", event_time("timestamp")).withWatermark("event_time", late_after)
    return store_updates(category_minute_stats(d), path, checkpoint)


def page_view_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard statistics per page category and minute, from the page stream, every row counted.

    Reads the page table as a stream with its declared schema, keeps the
    result table under the session's checkpoint folder, runs until the
    stream has caught up and returns the table as it stands.
    """
    root = scratch_dir(spark, "page-view-stats")
    run_available(live_page_view_stats(read_stream(spark, data_dir, "page_access"), f"{root}/table",
                                       f"{root}/checkpoint"))
    return latest_rows(spark, f"{root}/table", STATS_KEYS).select(*STATS_KEYS, "pv", "uv", "avg_stay")


def page_view_stats_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same dashboard computed in one batch pass over the page table."""
    return category_minute_stats(_pages(spark, data_dir))


PAGE_VIEW_STATS_SQL = """
SELECT epoch_ms(timestamp - timestamp % 60000) AS window_start,
       epoch_ms(timestamp - timestamp % 60000 + 60000) AS window_end,
       page_category, count(*) AS pv, count(DISTINCT user_id) AS uv,
       CAST(trunc(sum(coalesce(stay_duration, 0)) / count(*)) AS BIGINT) AS avg_stay
FROM page_access WHERE page_category IS NOT NULL
GROUP BY ALL
"""


def dedup_page_events_of(pages: DataFrame) -> DataFrame:
    return dedup_ttl(pages, "event_id", "timestamp", ["kafka_partition", "kafka_offset"], DEDUP_TTL_MS)


def dedup_page_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """First row per event id; an id is forgotten 36 hours after it was kept."""
    return dedup_page_events_of(_pages(spark, data_dir)).select(*_pages(spark, data_dir).columns)


DEDUP_PAGE_EVENTS_SQL = """
WITH RECURSIVE ordered AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY timestamp, kafka_partition, kafka_offset) AS rn
  FROM page_access
), walk AS (
  SELECT event_id, rn, timestamp AS kept_ts, true AS kept, kafka_partition, kafka_offset
  FROM ordered WHERE rn = 1
  UNION ALL
  SELECT o.event_id, o.rn,
         CASE WHEN o.timestamp >= w.kept_ts + 129600000 THEN o.timestamp ELSE w.kept_ts END,
         o.timestamp >= w.kept_ts + 129600000, o.kafka_partition, o.kafka_offset
  FROM walk w JOIN ordered o ON o.event_id = w.event_id AND o.rn = w.rn + 1
)
SELECT p.* FROM page_access p JOIN walk w
  ON p.kafka_partition = w.kafka_partition AND p.kafka_offset = w.kafka_offset
WHERE w.kept
"""


def live_dedup_page_events(pages: DataFrame, delay: str = "15 minutes") -> DataFrame:
    """The 36-hour event-id deduplication on a page stream, in event-time order.

    Each id's memory lives in keyed state (on disk with the RocksDB state
    store, saved with every checkpoint) and leaves it once the watermark
    passes 36 hours after the kept row; rows wait until the watermark passes
    them so the first row by event time is the one kept.
    """
    use_rocksdb_state(pages.sparkSession)
    return first_within(pages, ["event_id"], "timestamp", ["kafka_partition", "kafka_offset"], DEDUP_TTL_MS, delay)


def live_running_page_views(pages: DataFrame, delay: str = "15 minutes") -> DataFrame:
    """Every page view with the running view count of its URL, counted in event-time order on a stream.

    The count per URL is keyed state saved with the checkpoint, so after a
    forced stop and restart the stream continues the counts exactly.
    """
    d = pages.filter(F.col("page_url").isNotNull()).select("kafka_partition", "kafka_offset", "page_url", "timestamp")
    counted = running_counts(d, ["page_url"], "timestamp", ["kafka_partition", "kafka_offset"], delay, "pv")
    return counted.select("kafka_partition", "kafka_offset", "page_url", "pv")


def dedup_hashed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 36-hour deduplication keyed on a 64-bit hash of the event id."""
    pages = _pages(spark, data_dir)
    kept = dedup_hashed(pages, "event_id", "timestamp", ["kafka_partition", "kafka_offset"], DEDUP_TTL_MS)
    return kept.select("event_id", "timestamp", "kafka_partition", "kafka_offset")


def deduped_page_view_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard statistics after dropping redeliveries."""
    stats = category_minute_stats(dedup_page_events_of(_pages(spark, data_dir)))
    return save_table(spark, stats, scratch_dir(spark, "deduped-page-view-stats"))


DEDUPED_PAGE_VIEW_STATS_SQL = PAGE_VIEW_STATS_SQL.replace(
    "FROM page_access WHERE", f"FROM ({DEDUP_PAGE_EVENTS_SQL}) WHERE")


def dedup_bloom_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop page events whose id was probably seen earlier in arrival order (0.1% FPP)."""
    pages = _pages(spark, data_dir)
    kept = dedup_bloom(pages, "event_id", ["kafka_ts", "kafka_partition", "kafka_offset"],
                       F.date_trunc("hour", F.col("kafka_ts")), fpp=0.001)
    return kept.select("kafka_partition", "kafka_offset", "event_id")


# ------------------------------------------------------------ top pages

def page_counts(pages: DataFrame) -> DataFrame:
    """Views per URL in 5-minute windows sliding by 1 minute (an existing ``event_time`` is used as it is)."""
    d = pages.filter(F.col("page_url").isNotNull())
    if "event_time" not in d.columns:
        d = d.withColumn("event_time", event_time("timestamp"))
    return sliding(d, ["page_url"], "event_time", "5 minutes", "1 minute", [F.count(F.lit(1)).alias("views")])


def rank_windows(counts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` URLs with most views per window, ties by URL; the limit runs per task before the shuffle."""
    w = Window.partitionBy("window_start").orderBy(F.col("views").desc(), F.col("page_url"))
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("window_start", "window_end", "rank", "page_url", "views"))


def top_pages(pages: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` URLs by views per 5-minute window sliding by 1 minute."""
    return rank_windows(page_counts(pages), n)


def live_hot_pages(pages: DataFrame, path: str, checkpoint: str, delay: str = "10 minutes",
                   n: int = 10) -> DataStreamWriter:
    """A writer ranking the top ``n`` URLs of each sliding window of a page stream once it has closed.

    Counts run in append mode under a watermark ``delay`` behind the latest
    event time, so a window's counts are emitted once, when the watermark
    passes its end; each micro-batch then holds every URL of the windows it
    closes and ranks them. Rows later than the watermark are dropped. Each
    batch's ranking is stored under ``<path>/batch_id=<n>`` with overwrite.
    """
    d = pages.withColumn("event_time", event_time("timestamp")).withWatermark("event_time", delay)

    def store(batch: DataFrame, batch_id: int) -> None:
        rank_windows(batch, n).write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")

    return (page_counts(d).writeStream.outputMode("append").option("checkpointLocation", checkpoint)
            .foreachBatch(store))


def hot_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 page URLs per 5-minute window sliding by 1 minute."""
    return top_pages(_pages(spark, data_dir))


HOT_PAGES_SQL = """
WITH w AS (
  SELECT (timestamp - timestamp % 60000) - k * 60000 AS ws, page_url
  FROM page_access, range(0, 5) t(k) WHERE page_url IS NOT NULL
), c AS (SELECT ws, page_url, count(*) AS views FROM w GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY views DESC, page_url) AS rank FROM c)
SELECT epoch_ms(ws) AS window_start, epoch_ms(ws + 300000) AS window_end, CAST(rank AS INTEGER) AS rank,
       page_url, views
FROM r WHERE rank <= 10
"""


# ------------------------------------------------------------ aggregates

def channel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, visitors and mean stay per non-null channel, as written."""
    return (_pages(spark, data_dir).filter(F.col("channel").isNotNull()).groupBy("channel")
            .agg(F.count(F.lit(1)).alias("views"), F.count_distinct("user_id").alias("users"),
                 F.avg("stay_duration").alias("avg_stay")))


CHANNEL_STATS_SQL = """
SELECT channel, count(*) AS views, count(DISTINCT user_id) AS users, avg(stay_duration) AS avg_stay
FROM page_access WHERE channel IS NOT NULL GROUP BY channel
"""


def distinct_user_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (user, category) pairs; null is a value."""
    return _pages(spark, data_dir).select("user_id", "page_category").distinct()


DISTINCT_USER_CATEGORIES_SQL = "SELECT DISTINCT user_id, page_category FROM page_access"


def key_skew_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per page URL against the mean per URL and the total."""
    return key_skew(_pages(spark, data_dir), "page_url")


KEY_SKEW_SQL = """
WITH c AS (SELECT page_url, count(*) AS rows FROM page_access GROUP BY page_url)
SELECT page_url, rows, rows / (SELECT sum(rows) FROM c) AS share,
       rows / ((SELECT sum(rows) FROM c) / (SELECT count(*) FROM c)) AS ratio FROM c
"""


def hot_key_page_counts(spark: SparkSession, data_dir: str, salts: int = 16) -> DataFrame:
    """Views per URL counted in two salted phases so a hot URL spreads over tasks."""
    pages = _pages(spark, data_dir).filter(F.col("page_url").isNotNull())
    salt = F.pmod(F.xxhash64("kafka_partition", "kafka_offset"), F.lit(salts))
    return salted_count(pages, "page_url", salt, "views")


HOT_KEY_PAGE_COUNTS_SQL = """
SELECT page_url, count(*) AS views FROM page_access WHERE page_url IS NOT NULL GROUP BY page_url
"""


def daily_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct visitors per UTC day and URL."""
    sets = save_table(spark, visitor_sets_of(_pages(spark, data_dir)), scratch_dir(spark, "visitor-sets"))
    return sets.groupBy("day", "page_url").agg(F.count(F.lit(1)).alias("uv"))


DAILY_UV_SQL = """
SELECT CAST(epoch_ms(timestamp) AS DATE) AS day, page_url, count(DISTINCT user_id) AS uv
FROM page_access WHERE page_url IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL
"""


def visitor_sets_of(pages: DataFrame) -> DataFrame:
    """Per UTC day and URL, the set of visitor ids: one row per set key and member, with day and URL."""
    d = pages.filter(F.col("page_url").isNotNull() & F.col("user_id").isNotNull())
    key = F.concat(F.lit("uv:"), F.date_format(event_time("timestamp"), "yyyyMMdd"), F.lit(":"), F.col("page_url"))
    return d.select(key.alias("key"), F.col("user_id").alias("member"),
                    F.to_date(event_time("timestamp")).alias("day"), "page_url").distinct()


def daily_visitor_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-day visitor set store: one row per set key and member."""
    return visitor_sets_of(_pages(spark, data_dir)).select("key", "member")


DAILY_VISITOR_SETS_SQL = """
SELECT DISTINCT 'uv:' || strftime(make_timestamp(timestamp * 1000), '%Y%m%d') || ':' || page_url AS key,
       user_id AS member
FROM page_access WHERE page_url IS NOT NULL AND user_id IS NOT NULL
"""


def daily_uv_approx(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Distinct visitors per UTC day and URL from HyperLogLog sketches.

    Sketches are built per source partition and merged, as separate files or
    micro-batches would be; the estimate does not depend on that split.
    """
    d = (_pages(spark, data_dir).filter(F.col("page_url").isNotNull() & F.col("user_id").isNotNull())
         .withColumn("day", F.to_date(event_time("timestamp"))))
    parts = d.groupBy("day", "page_url", "kafka_partition").agg(F.hll_sketch_agg("user_id", lg_k).alias("s"))
    return (parts.groupBy("day", "page_url").agg(F.hll_union_agg("s").alias("s"))
            .select("day", "page_url", F.hll_sketch_estimate("s").alias("uv_estimate")))


def running_distinct_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visitors of the page so far that day, for every page view.

    A user's first view of the page that day is flagged, then the flags are
    summed in order with the chunked running sum (chunks are hours), so the
    home page's many views do not all land in one task.
    """
    d = (_pages(spark, data_dir).filter(F.col("page_url").isNotNull())
         .withColumn("day", F.to_date(event_time("timestamp"))))
    order = ["timestamp", "kafka_partition", "kafka_offset"]
    # Views without a visitor never count: apart from each other, they don't fill one task.
    apart = F.when(F.col("user_id").isNull(), F.xxhash64(*order))
    w_user = Window.partitionBy("day", "page_url", "user_id", apart).orderBy(*order)
    flagged = d.withColumn("__first", F.when(F.col("user_id").isNotNull() & (F.row_number().over(w_user) == 1), 1)
                           .otherwise(0))
    out = running_aggregate(flagged, ["day", "page_url"], [F.col(c) for c in order], F.col("__first"),
                            "uv_so_far", agg="sum", chunk=F.floor(F.col("timestamp") / HOUR_MS))
    return out.select("kafka_partition", "kafka_offset", "day", "page_url",
                      F.col("uv_so_far").cast("bigint"))


RUNNING_DISTINCT_VISITORS_SQL = """
WITH d AS (
  SELECT *, CAST(epoch_ms(timestamp) AS DATE) AS day FROM page_access WHERE page_url IS NOT NULL
), f AS (
  SELECT *, CASE WHEN user_id IS NOT NULL AND row_number() OVER (
      PARTITION BY day, page_url, user_id ORDER BY timestamp, kafka_partition, kafka_offset) = 1
    THEN 1 ELSE 0 END AS first_visit FROM d
)
SELECT kafka_partition, kafka_offset, day, page_url,
       CAST(sum(first_visit) OVER (PARTITION BY day, page_url ORDER BY timestamp, kafka_partition, kafka_offset
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS uv_so_far
FROM f
"""


def running_page_views_of(pages: DataFrame) -> DataFrame:
    d = pages.filter(F.col("page_url").isNotNull())
    order = [F.col("timestamp"), F.col("kafka_partition"), F.col("kafka_offset")]
    out = running_aggregate(d, ["page_url"], order, F.lit(1), "pv", agg="sum",
                            chunk=F.floor(F.col("timestamp") / HOUR_MS))
    return out.select("kafka_partition", "kafka_offset", "page_url", F.col("pv").cast("bigint"))


def running_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running view count per URL, one output per page view."""
    return running_page_views_of(_pages(spark, data_dir))


RUNNING_PAGE_VIEWS_SQL = """
SELECT kafka_partition, kafka_offset, page_url,
       count(*) OVER (PARTITION BY page_url ORDER BY timestamp, kafka_partition, kafka_offset
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv
FROM page_access WHERE page_url IS NOT NULL
"""


def page_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitor sessions closed after more than 5 minutes without a view."""
    d = _pages(spark, data_dir).filter(F.col("user_id").isNotNull())
    return ordered_sessions(d, ["user_id"], "timestamp", 300_000,
                            [F.count(F.lit(1)).alias("views"), F.count_distinct("page_url").alias("pages")], HOUR_MS)


PAGE_SESSIONS_SQL = """
WITH g AS (
  SELECT user_id, timestamp, page_url,
         kafka_partition, kafka_offset,
         CASE WHEN timestamp - lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp, kafka_partition,
                                                    kafka_offset) <= 300000
              THEN 0 ELSE 1 END AS new_session
  FROM page_access WHERE user_id IS NOT NULL
), s AS (
  SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY timestamp, kafka_partition, kafka_offset
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g
)
SELECT user_id, epoch_ms(min(timestamp)) AS session_start, epoch_ms(max(timestamp) + 300000) AS session_end,
       count(*) AS views, count(DISTINCT page_url) AS pages
FROM s GROUP BY user_id, sid
"""


def window_all_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and visitors per 1-minute window over the whole stream, without a key."""
    d = _pages(spark, data_dir).withColumn("event_time", event_time("timestamp"))
    return tumbling(d, [], "event_time", "1 minute",
                    [F.count(F.lit(1)).alias("views"), F.count_distinct("user_id").alias("users")])


WINDOW_ALL_COUNTS_SQL = """
SELECT epoch_ms(timestamp - timestamp % 60000) AS window_start,
       epoch_ms(timestamp - timestamp % 60000 + 60000) AS window_end,
       count(*) AS views, count(DISTINCT user_id) AS users
FROM page_access GROUP BY ALL
"""


def arrival_time_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per 1-minute window of broker append time, with rows whose event time is earlier."""
    d = _pages(spark, data_dir)
    counts = tumbling(d.withColumn("__ets", event_time("timestamp")), [], "kafka_ts", "1 minute", [
        F.count(F.lit(1)).alias("views"),
        F.sum(F.when(F.col("__ets") < F.window("kafka_ts", "1 minute").start, 1).otherwise(0)).alias("late_rows"),
    ])
    return counts.withColumn("late_rows", F.col("late_rows").cast("bigint"))


ARRIVAL_TIME_WINDOWS_SQL = """
WITH d AS (SELECT *, epoch_ms(epoch_ms(kafka_ts) - epoch_ms(kafka_ts) % 60000) AS ws FROM page_access)
SELECT ws AS window_start, ws + INTERVAL 1 MINUTE AS window_end, count(*) AS views,
       CAST(sum(CASE WHEN epoch_ms(timestamp) < ws THEN 1 ELSE 0 END) AS BIGINT) AS late_rows
FROM d GROUP BY ws
"""


def rewindow_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute view counts per category rolled into hourly totals and peaks."""
    d = (_pages(spark, data_dir).filter(F.col("page_category").isNotNull())
         .withColumn("event_time", event_time("timestamp")))
    minutes = tumbling(d, ["page_category"], "event_time", "1 minute", [F.count(F.lit(1)).alias("pv")])
    return rewindow(minutes, ["page_category"], "window_start", "1 hour", [
        F.count(F.lit(1)).alias("minutes"), F.sum("pv").alias("pv_total"), F.max("pv").alias("pv_peak"),
    ], "hour_start", "hour_end").select("page_category", "hour_start", "hour_end", "minutes",
                                        "pv_total", "pv_peak")


REWINDOW_HOURLY_SQL = """
WITH m AS (
  SELECT page_category, timestamp - timestamp % 60000 AS ms, count(*) AS pv
  FROM page_access WHERE page_category IS NOT NULL GROUP BY ALL
)
SELECT page_category, epoch_ms(ms - ms % 3600000) AS hour_start, epoch_ms(ms - ms % 3600000 + 3600000) AS hour_end,
       count(*) AS minutes, sum(pv) AS pv_total, max(pv) AS pv_peak
FROM m GROUP BY ALL
"""


# --------------------------------------------------------------- projections

def page_event_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select, rename and type page-view columns, event time as a timestamp."""
    return _pages(spark, data_dir).select(
        "kafka_partition", "kafka_offset", "event_id", "user_id", F.col("page_url").alias("url"),
        F.col("page_category").alias("category"), event_time("timestamp").alias("event_time"),
        F.col("stay_duration").alias("stay_seconds"))


PAGE_EVENT_PROJECTION_SQL = """
SELECT kafka_partition, kafka_offset, event_id, user_id, page_url AS url, page_category AS category,
       epoch_ms(timestamp) AS event_time, stay_duration AS stay_seconds FROM page_access
"""


def add_calendar_columns(spark: SparkSession, data_dir: str, zone: str = "Asia/Shanghai") -> DataFrame:
    """Local day, day start and day end (23:59:59) of each page view."""
    from streamfold.functions.times import local_day, local_day_end, local_day_start
    ts = event_time("timestamp")
    return _pages(spark, data_dir).select("kafka_partition", "kafka_offset", local_day(ts, zone).alias("day"),
                                          local_day_start(ts, zone).alias("day_start"),
                                          local_day_end(ts, zone).alias("day_end"))


ADD_CALENDAR_COLUMNS_SQL = """
SELECT kafka_partition, kafka_offset,
       strftime(epoch_ms(timestamp + 28800000), '%Y-%m-%d') AS day,
       epoch_ms((timestamp + 28800000) - (timestamp + 28800000) % 86400000 - 28800000) AS day_start,
       epoch_ms((timestamp + 28800000) - (timestamp + 28800000) % 86400000 - 28800000 + 86399000) AS day_end
FROM page_access
"""


def observe_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counters gathered while a page-view job writes its own output, as one row.

    The job here is the projection, written to the ``noop`` sink; the counters
    ride along on that single pass.
    """
    pages = _pages(spark, data_dir)
    observed, obs = observe_counts(pages, "page_counters", {
        "rows": F.count(F.lit(1)),
        "null_user_rows": F.count_if(F.col("user_id").isNull()),
        "null_stay_rows": F.count_if(F.col("stay_duration").isNull()),
        "late_rows": F.count_if(F.col("timestamp") < F.unix_millis("kafka_ts") - 10000),
        "max_stay": F.max("stay_duration"),
    })
    observed.select("event_id", "timestamp").write.format("noop").mode("overwrite").save()
    got = obs.get
    return spark.createDataFrame(
        [(got["rows"], got["null_user_rows"], got["null_stay_rows"], got["late_rows"], got["max_stay"])],
        "rows BIGINT, null_user_rows BIGINT, null_stay_rows BIGINT, late_rows BIGINT, max_stay BIGINT")


OBSERVE_COUNTS_SQL = """
SELECT count(*) AS rows, count(*) FILTER (WHERE user_id IS NULL) AS null_user_rows,
       count(*) FILTER (WHERE stay_duration IS NULL) AS null_stay_rows,
       count(*) FILTER (WHERE timestamp < epoch_ms(kafka_ts) - 10000) AS late_rows,
       max(stay_duration) AS max_stay
FROM page_access
"""
