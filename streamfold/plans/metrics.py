"""Metric and alerting jobs: readings, rule alerts, outages, gauges and metric exports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from streamfold.functions.metrics import finite_number, map_number, point_line
from streamfold.operators.aggregate import extreme_row, mean_aggregate, value_histogram
from streamfold.operators.dedup import dedup_monotonic, emit_on_change
from streamfold.operators.joins import asof_versions, broadcast_if_small, lookup_join, versions_with_validity
from streamfold.operators.models import score_with_previous_model, window_regressions
from streamfold.operators.scan import neighbor_row, running_last
from streamfold.operators.windows import distinct_count, event_time, sliding, tumbling, window_values
from streamfold.session import scratch_dir
from streamfold.sources.stores import KeyedFolder
from streamfold.sources.tables import read_stream, read_table, save_table
from streamfold.streaming.refresh import RefreshingTable
from streamfold.streaming.runner import run_available
from streamfold.streaming.sinks import bulk_write, FolderStore, read_folder_table, save_dead_letters
from streamfold.streaming.state import silence_alerts

ARRIVAL = ["kafka_partition", "kafka_offset"]
LATEST = ["timestamp", "kafka_partition", "kafka_offset"]
OFFSET_CHUNK = 1 << 20
HOUR_MS = 3_600_000


def _metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "server_metrics")


def _order(*cols: str):
    return F.struct(*[F.col(c) for c in cols])


# ------------------------------------------------------------------ readings

def latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most recent reading per host and metric; its value may be null."""
    return extreme_row(_metrics(spark, data_dir), ["host", "metric_name"], _order(*LATEST),
                       ["timestamp", "value"])


LATEST_READING_SQL = """
SELECT host, metric_name, r.timestamp, r.value FROM (
  SELECT host, metric_name, arg_max(struct_pack(timestamp := timestamp, value := value),
                                    (timestamp, kafka_partition, kafka_offset)) AS r
  FROM server_metrics GROUP BY ALL)
"""


def peak_reading_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole reading with the largest value per host and metric; the earlier one wins a tie."""
    d = _metrics(spark, data_dir).filter(F.col("value").isNotNull())
    by = F.struct(F.col("value"), -F.col("timestamp"), -F.col("kafka_partition"), -F.col("kafka_offset"))
    return extreme_row(d, ["host", "metric_name"], by,
                       ["value", "timestamp", "kafka_partition", "kafka_offset", "application"])


PEAK_READING_ROW_SQL = """
SELECT host, metric_name,
       arg_max(struct_pack(value := value, timestamp := timestamp, kafka_partition := kafka_partition,
                           kafka_offset := kafka_offset, application := application),
               (value, -timestamp, -kafka_partition, -kafka_offset)) AS r
FROM server_metrics WHERE value IS NOT NULL GROUP BY ALL
"""
PEAK_READING_ROW_SQL = f"""
SELECT host, metric_name, r.value, r.timestamp, r.kafka_partition, r.kafka_offset, r.application
FROM ({PEAK_READING_ROW_SQL})
"""


def value_histogram_metrics(spark: SparkSession, data_dir: str, last_n: int = 500) -> DataFrame:
    """Histogram statistics of the last 500 values per host and metric."""
    return value_histogram(_metrics(spark, data_dir), ["host", "metric_name"], "value", LATEST, last_n)


def _pct(q: float) -> str:
    return f"""CASE WHEN {q} * (n + 1) < 1 THEN v[1] WHEN {q} * (n + 1) >= n THEN v[n]
  ELSE v[CAST(floor({q} * (n + 1)) AS BIGINT)] + ({q} * (n + 1) - floor({q} * (n + 1)))
       * (v[CAST(floor({q} * (n + 1)) AS BIGINT) + 1] - v[CAST(floor({q} * (n + 1)) AS BIGINT)]) END"""


VALUE_HISTOGRAM_SQL = f"""
WITH r AS (
  SELECT host, metric_name, value, row_number() OVER (PARTITION BY host, metric_name
         ORDER BY timestamp DESC, kafka_partition DESC, kafka_offset DESC) AS rn
  FROM server_metrics WHERE value IS NOT NULL
), g AS (
  SELECT host, metric_name, count(*) AS n, min(value) AS min, max(value) AS max, avg(value) AS mean,
         stddev_samp(value) AS stddev, list(value ORDER BY value) AS v
  FROM r WHERE rn <= 500 GROUP BY ALL
)
SELECT host, metric_name, n, min, max, mean, stddev, {_pct(0.5)} AS p50, {_pct(0.75)} AS p75,
       {_pct(0.95)} AS p95, {_pct(0.98)} AS p98, {_pct(0.99)} AS p99, {_pct(0.999)} AS p999
FROM g
"""


def kv_hash_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host a hash from metric name to its latest value, as a cache would hold it."""
    d = _metrics(spark, data_dir).filter(F.col("value").isNotNull())
    latest = extreme_row(d, ["host", "metric_name"], _order(*LATEST), ["value"])
    entries = latest.select(F.concat(F.lit("host:"), "host").alias("key"), F.col("metric_name").alias("field"),
                            "value")
    return save_table(spark, entries, scratch_dir(spark, "host-hashes"))


KV_HASH_SNAPSHOT_SQL = """
SELECT 'host:' || host AS key, metric_name AS field, arg_max(value, (timestamp, kafka_partition, kafka_offset)) AS value
FROM server_metrics WHERE value IS NOT NULL GROUP BY host, metric_name
"""


def pack_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per host and time with a map from metric name to its latest value there."""
    d = _metrics(spark, data_dir)
    per_metric = d.groupBy("host", "timestamp", "metric_name").agg(
        F.max_by(F.struct("value", "application", *[F.col(c) for c in ARRIVAL]), _order(*ARRIVAL)).alias("r"))
    return per_metric.groupBy("host", "timestamp").agg(
        F.max_by(F.col("r.application"), F.struct(F.col("r.kafka_partition"), F.col("r.kafka_offset")))
        .alias("application"),
        F.map_from_entries(F.collect_list(F.struct("metric_name", F.col("r.value")))).alias("fields"))


PACK_METRICS_SQL = """
WITH m AS (
  SELECT host, timestamp, metric_name, arg_max(value, (kafka_partition, kafka_offset)) AS value,
         max((kafka_partition, kafka_offset)) AS pos,
         arg_max(application, (kafka_partition, kafka_offset)) AS application
  FROM server_metrics GROUP BY ALL
)
SELECT host, timestamp, arg_max(application, pos) AS application,
       map_from_entries(list((metric_name, value))) AS fields
FROM m GROUP BY host, timestamp
"""


def emit_on_change_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that differ from the previous reading of the same host and metric."""
    chunk = F.struct(F.col("kafka_partition"), F.floor(F.col("kafka_offset") / OFFSET_CHUNK))
    kept = emit_on_change(_metrics(spark, data_dir), ["host", "metric_name"], "value", ARRIVAL, chunk=chunk)
    return kept.select("kafka_partition", "kafka_offset", "host", "metric_name", "timestamp", "value")


EMIT_ON_CHANGE_SQL = """
WITH o AS (
  SELECT *, row_number() OVER w AS n, lag(value) OVER w AS prev FROM server_metrics
  WINDOW w AS (PARTITION BY host, metric_name ORDER BY kafka_partition, kafka_offset)
)
SELECT kafka_partition, kafka_offset, host, metric_name, timestamp, value
FROM o WHERE n = 1 OR value IS DISTINCT FROM prev
"""


def monotonic_readings(metrics: DataFrame, key: str = "host") -> DataFrame:
    """Readings newer than every earlier reading of the key, in arrival order."""
    chunk = F.struct(F.col("kafka_partition"), F.floor(F.col("kafka_offset") / OFFSET_CHUNK))
    return dedup_monotonic(metrics, [key], "timestamp", ARRIVAL, chunk=chunk)


def dedup_monotonic_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a reading only if it is newer than every earlier reading of its host."""
    return monotonic_readings(_metrics(spark, data_dir)).select(
        "kafka_partition", "kafka_offset", "host", "metric_name", "timestamp", "value")


DEDUP_MONOTONIC_SQL = """
WITH o AS (
  SELECT *, max(timestamp) OVER (PARTITION BY host ORDER BY kafka_partition, kafka_offset
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM server_metrics
)
SELECT kafka_partition, kafka_offset, host, metric_name, timestamp, value
FROM o WHERE prev_max IS NULL OR timestamp > prev_max
"""


def metric_average(spark: SparkSession, data_dir: str, key: str = "host") -> DataFrame:
    """Out-of-order readings dropped per host, then the 1-minute mean per host and metric."""
    kept = monotonic_readings(_metrics(spark, data_dir), key).withColumn("event_time", event_time("timestamp"))
    return tumbling(kept, ["host", "metric_name"], "event_time", "1 minute", [
        F.avg("value").alias("avg_value"), F.count(F.lit(1)).alias("readings")]).select(
        "host", "metric_name", "window_start", "window_end", "avg_value", "readings")


METRIC_AVERAGE_SQL = f"""
WITH k AS ({DEDUP_MONOTONIC_SQL})
SELECT host, metric_name, epoch_ms(timestamp - timestamp % 60000) AS window_start,
       epoch_ms(timestamp - timestamp % 60000 + 60000) AS window_end, avg(value) AS avg_value, count(*) AS readings
FROM k GROUP BY ALL
"""


def user_average_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean value per host and metric through a create/add/merge/result user aggregate."""
    return mean_aggregate().apply(_metrics(spark, data_dir), ["host", "metric_name"], "value")


USER_AVERAGE_AGGREGATE_SQL = """
SELECT host, metric_name, count(value) AS cnt, avg(value) AS mean FROM server_metrics GROUP BY ALL
"""


def repartition_by_host(spark: SparkSession, data_dir: str, partitions: int = 8) -> DataFrame:
    """Readings redistributed by host; every row once, all rows of a host in one partition."""
    return (_metrics(spark, data_dir).repartition(partitions, "host")
            .select("kafka_partition", "kafka_offset", "metric_name", "host", "value", "timestamp"))


REPARTITION_BY_HOST_SQL = """
SELECT kafka_partition, kafka_offset, metric_name, host, value, timestamp FROM server_metrics
"""


# ------------------------------------------------------------------ windows

def peak_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Max per host and metric over 5-minute windows sliding by 1 minute; warn over the limits.

    Only the two limited metrics can alert, so the filter runs before the
    five-fold window expansion.
    """
    d = (_metrics(spark, data_dir).filter(F.col("metric_name").isin("cpu_usage", "memory_usage"))
         .withColumn("event_time", event_time("timestamp")))
    peaks = sliding(d, ["host", "metric_name"], "event_time", "5 minutes", "1 minute",
                    [F.max("value").alias("max_value")])
    breach = (((F.col("metric_name") == "cpu_usage") & (F.col("max_value") > 90))
              | ((F.col("metric_name") == "memory_usage") & (F.col("max_value") > 85)))
    return peaks.filter(breach).select("host", "metric_name", "window_start", "window_end", "max_value",
                                       F.lit("WARNING").alias("level"), F.col("window_end").alias("alert_time"))


PEAK_ALERTS_SQL = """
WITH w AS (
  SELECT host, metric_name, (timestamp - timestamp % 60000) - k * 60000 AS ws, value
  FROM server_metrics, range(0, 5) t(k)
), g AS (SELECT host, metric_name, ws, max(value) AS max_value FROM w GROUP BY ALL)
SELECT host, metric_name, epoch_ms(ws) AS window_start, epoch_ms(ws + 300000) AS window_end, max_value,
       'WARNING' AS level, epoch_ms(ws + 300000) AS alert_time
FROM g WHERE (metric_name = 'cpu_usage' AND max_value > 90) OR (metric_name = 'memory_usage' AND max_value > 85)
"""


def sliding_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per metric: readings, mean value and hosts over 5-minute windows sliding by 1 minute."""
    d = _metrics(spark, data_dir).withColumn("event_time", event_time("timestamp"))
    return sliding(d, ["metric_name"], "event_time", "5 minutes", "1 minute", [
        F.count(F.lit(1)).alias("readings"), F.avg("value").alias("avg_value"),
        distinct_count(d, "host").alias("hosts")]).select(
        "metric_name", "window_start", "window_end", "readings", "avg_value", "hosts")


SLIDING_WINDOW_STATS_SQL = """
WITH w AS (
  SELECT metric_name, host, (timestamp - timestamp % 60000) - k * 60000 AS ws, value
  FROM server_metrics, range(0, 5) t(k)
)
SELECT metric_name, epoch_ms(ws) AS window_start, epoch_ms(ws + 300000) AS window_end, count(*) AS readings,
       avg(value) AS avg_value, count(DISTINCT host) AS hosts
FROM w GROUP BY ALL
"""


def window_apply_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered CPU values per host and 1-minute window, with the window bounds."""
    d = (_metrics(spark, data_dir).filter(F.col("metric_name") == "cpu_usage")
         .withColumn("event_time", event_time("timestamp")))
    return window_values(d, ["host"], "event_time", "1 minute", LATEST, "value").select(
        "host", "window_start", "window_end", "n", "values")


WINDOW_APPLY_LISTS_SQL = """
SELECT host, epoch_ms(timestamp - timestamp % 60000) AS window_start,
       epoch_ms(timestamp - timestamp % 60000 + 60000) AS window_end, count(*) AS n,
       coalesce(list(value ORDER BY timestamp, kafka_partition, kafka_offset) FILTER (WHERE value IS NOT NULL),
                []::DOUBLE[]) AS values
FROM server_metrics WHERE metric_name = 'cpu_usage' GROUP BY ALL
"""


def windowed_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per metric and hour a least-squares line over minute-of-hour; rows scored by the latest earlier hour."""
    d = (_metrics(spark, data_dir).filter(F.col("value").isNotNull())
         .withColumn("x", (F.pmod("timestamp", F.lit(3_600_000)) / 60000.0))
         .withColumn("hour", F.date_trunc("hour", event_time("timestamp"))))
    models = window_regressions(d, ["metric_name"], "hour", "x", "value")
    scored = score_with_previous_model(d, models, ["metric_name"], "hour", "model_hour")
    return scored.select("kafka_partition", "kafka_offset", "metric_name", "model_hour",
                         (F.col("a") + F.col("b") * F.col("x")).alias("prediction"))


WINDOWED_MODEL_SCORES_SQL = """
WITH d AS (
  SELECT *, (timestamp % 3600000) / 60000.0 AS x, timestamp - timestamp % 3600000 AS hour
  FROM server_metrics WHERE value IS NOT NULL
), m AS (
  SELECT metric_name, hour, regr_intercept(value, x) AS a, regr_slope(value, x) AS b
  FROM d GROUP BY ALL HAVING count(DISTINCT x) >= 2
), pick AS (
  SELECT d.kafka_partition, d.kafka_offset, d.metric_name, d.x, max(m.hour) AS model_hour
  FROM d JOIN m ON m.metric_name = d.metric_name AND m.hour < d.hour GROUP BY ALL
)
SELECT p.kafka_partition, p.kafka_offset, p.metric_name, epoch_ms(p.model_hour) AS model_hour, m.a + m.b * p.x AS prediction
FROM pick p JOIN m ON m.metric_name = p.metric_name AND m.hour = p.model_hour
"""


# ------------------------------------------------------------------ rules

def rule_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule versions (exact duplicates once) with the time each holds until."""
    return versions_with_validity(read_table(spark, data_dir, "alert_rules"), "rule_id", "updated_at")


def _reading_time():
    return event_time("timestamp")


def tested_readings(metrics: DataFrame, versions: DataFrame) -> DataFrame:
    """Each reading with every enabled rule version live at its time, and whether that rule ``fires``."""
    live = versions.filter(F.col("enabled")).select(
        "rule_id", F.col("metric_name").alias("rule_metric"), "operator", "threshold", "alert_level",
        "updated_at", "valid_until")
    m = metrics.withColumn("alert_time", _reading_time()).withColumn("rule_metric", F.col("metric_name"))
    joined = asof_versions(m, live, ["rule_metric"], F.col("alert_time"), "updated_at")
    v, t, op = F.col("value"), F.col("threshold"), F.col("operator")
    fires = (F.when(op == "GT", v > t).when(op == "GTE", v >= t).when(op == "LT", v < t)
             .when(op == "LTE", v <= t).otherwise(False))
    return joined.withColumn("fires", F.coalesce(fires, F.lit(False))).drop("rule_metric")


def dynamic_rule_alerts_of(metrics: DataFrame, versions: DataFrame) -> DataFrame:
    """Alerts of the readings that break a rule live at their time."""
    return tested_readings(metrics, versions).filter("fires").select(
        "kafka_partition", "kafka_offset", "rule_id", "host", "metric_name", "value", "operator", "threshold",
        "alert_level", "alert_time")


def dynamic_rule_alerts_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts from every reading against the threshold rules live at its time, as one batch job."""
    return dynamic_rule_alerts_of(_metrics(spark, data_dir), rule_versions(spark, data_dir))


def dynamic_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same alerts from a stream of readings and a stream of rule changes, written as they are raised.

    All input so far is caught up in one batch, so every reading meets the versions that hold at its time.
    """
    root = scratch_dir(spark, "rule-alerts")
    run_available(live_rule_alerts(read_stream(spark, data_dir, "server_metrics"), read_stream(spark, data_dir, "alert_rules"),
                                   f"{root}/versions", f"{root}/alerts", f"{root}/checkpoint"))
    return read_folder_table(spark, f"{root}/alerts").drop("batch_id")


RULE_VERSIONS_SQL = """
SELECT *, lead(updated_at) OVER (PARTITION BY rule_id ORDER BY updated_at) AS valid_until
FROM (SELECT DISTINCT * FROM alert_rules)
"""

DYNAMIC_RULE_ALERTS_SQL = f"""
WITH v AS ({RULE_VERSIONS_SQL}),
m AS (SELECT *, make_timestamptz(timestamp * 1000) AS t FROM server_metrics)
SELECT m.kafka_partition, m.kafka_offset, v.rule_id, m.host, m.metric_name, m.value, v.operator, v.threshold,
       v.alert_level, epoch_ms(m.timestamp) AS alert_time
FROM m JOIN v ON v.metric_name = m.metric_name AND v.updated_at <= m.t AND (v.valid_until IS NULL OR m.t < v.valid_until)
WHERE v.enabled AND CASE v.operator WHEN 'GT' THEN m.value > v.threshold WHEN 'GTE' THEN m.value >= v.threshold
                                    WHEN 'LT' THEN m.value < v.threshold WHEN 'LTE' THEN m.value <= v.threshold
                                    ELSE false END
"""


RULE_COLUMNS = ["rule_id", "rule_name", "metric_name", "operator", "threshold", "alert_level", "enabled",
                "window_size_seconds", "updated_at"]


def live_rule_alerts(readings: DataFrame, rules: DataFrame, versions_path: str, alerts_path: str,
                     checkpoint: str) -> DataStreamWriter:
    """A writer testing a reading stream against a rule stream, applying rule changes as they arrive.

    Both streams run in one query. Each micro-batch first appends its rule
    rows to the version table at ``versions_path`` (appending a batch again
    after a restart is harmless: exact duplicate versions count once), then
    tests its readings against every version known so far that holds at the
    reading's time, and stores the alerts under ``<alerts_path>/batch_id=<n>``
    with overwrite. The version table is small and broadcast once measured.
    """
    metric_cols = ["kafka_partition", "kafka_offset", "metric_name", "value", "host", "timestamp"]
    reading = F.struct(*[F.col(c) for c in metric_cols])
    rule = F.struct(*[F.col(c) for c in RULE_COLUMNS])
    reading_type = readings.select(reading.alias("r")).schema["r"].dataType
    rule_type = rules.select(rule.alias("r")).schema["r"].dataType
    rule_schema = rules.select(*RULE_COLUMNS).schema
    both = (readings.select(reading.alias("reading"), F.lit(None).cast(rule_type).alias("rule"))
            .unionByName(rules.select(F.lit(None).cast(reading_type).alias("reading"), rule.alias("rule"))))
    spark = readings.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.filter(F.col("rule").isNotNull()).select("rule.*").write.mode("append").parquet(versions_path)
            versions = versions_with_validity(spark.read.schema(rule_schema).parquet(versions_path),
                                              "rule_id", "updated_at")
            metrics = batch.filter(F.col("reading").isNotNull()).select("reading.*")
            (dynamic_rule_alerts_of(metrics, versions).write.mode("overwrite")
             .parquet(f"{alerts_path.rstrip('/')}/batch_id={batch_id}"))
        finally:
            batch.unpersist()

    return both.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)


def asof_rule_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading with the latest version of every rule on its metric as of its time."""
    versions = rule_versions(spark, data_dir).select(
        "rule_id", F.col("metric_name").alias("rule_metric"), "updated_at", "valid_until", "enabled",
        "operator", "threshold")
    m = _metrics(spark, data_dir).withColumn("__t", _reading_time()).withColumn("rule_metric", F.col("metric_name"))
    joined = asof_versions(m, versions, ["rule_metric"], F.col("__t"), "updated_at")
    return joined.select("kafka_partition", "kafka_offset", "rule_id", F.col("updated_at").alias("version_time"),
                         "enabled", "operator", "threshold")


ASOF_RULE_VERSION_SQL = f"""
WITH v AS ({RULE_VERSIONS_SQL}),
m AS (SELECT *, make_timestamptz(timestamp * 1000) AS t FROM server_metrics)
SELECT m.kafka_partition, m.kafka_offset, v.rule_id, v.updated_at AS version_time, v.enabled, v.operator, v.threshold
FROM m JOIN v ON v.metric_name = m.metric_name AND v.updated_at <= m.t AND (v.valid_until IS NULL OR m.t < v.valid_until)
"""


def rule_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule store: per rule id its latest version."""
    rules = read_table(spark, data_dir, "alert_rules").dropDuplicates()
    return extreme_row(rules, ["rule_id"], F.col("updated_at"),
                       ["metric_name", "enabled", "threshold", "updated_at"])


def lookup_rules(spark: SparkSession, data_dir: str, fetch: Callable[[str], list[dict]] | None = None,
                 timeout_s: float = 30.0, failed_path: str | None = None) -> DataFrame:
    """Each reading with the stored rules of its metric; no match gives no row.

    ``fetch`` asks the store for the rules of one metric name; without one, the
    rules are put into a keyed folder store and asked for there. Each metric
    name is looked up once, a bounded number at a time. A lookup that fails or
    takes over ``timeout_s`` seconds is written to ``failed_path`` with its
    reason, and its readings get no row.
    """
    if fetch is None:
        fetch = KeyedFolder.write(rule_store(spark, data_dir), "metric_name", scratch_dir(spark, "rule-store"))
    names = _metrics(spark, data_dir).select("metric_name").distinct()
    answers = save_table(spark, lookup_join(names, "metric_name", fetch, "metric_name string, rule_id string, enabled boolean, threshold double",
                                            timeout_s=timeout_s), scratch_dir(spark, "rule-answers"))
    save_table(spark, answers.filter(F.col("lookup_error").isNotNull()).select("metric_name", "lookup_error"),
               failed_path or scratch_dir(spark, "failed-lookups"))
    found = broadcast_if_small(answers.filter(F.col("lookup_error").isNull()).drop("lookup_error"))
    return (_metrics(spark, data_dir).join(found, "metric_name")
            .select("kafka_partition", "kafka_offset", "rule_id", "enabled", "threshold"))


LOOKUP_RULES_SQL = """
WITH s AS (
  SELECT rule_id, arg_max(metric_name, updated_at) AS metric_name, arg_max(enabled, updated_at) AS enabled,
         arg_max(threshold, updated_at) AS threshold FROM (SELECT DISTINCT * FROM alert_rules) GROUP BY rule_id
)
SELECT m.kafka_partition, m.kafka_offset, s.rule_id, s.enabled, s.threshold
FROM server_metrics m JOIN s ON s.metric_name = m.metric_name
"""


def allowlist_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose metric name is in the broadcast rule set."""
    allowed = broadcast_if_small(read_table(spark, data_dir, "alert_rules").select("metric_name").distinct())
    return (_metrics(spark, data_dir).join(allowed, "metric_name", "left_semi")
            .select("kafka_partition", "kafka_offset", "metric_name", "host", "value", "timestamp"))


ALLOWLIST_JOIN_SQL = """
SELECT kafka_partition, kafka_offset, metric_name, host, value, timestamp FROM server_metrics
WHERE metric_name IN (SELECT metric_name FROM alert_rules)
"""


def static_limits_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings joined to a literal table of peak limits, flagged when above the limit."""
    # Fixed peak limits per metric.
    limits = spark.createDataFrame([("cpu_usage", 90.0), ("memory_usage", 85.0)], "metric_name STRING, limit DOUBLE")
    return (_metrics(spark, data_dir).join(F.broadcast(limits), "metric_name")
            .select("kafka_partition", "kafka_offset", "metric_name", "value", "limit",
                    (F.col("value") > F.col("limit")).alias("breach")))


STATIC_LIMITS_TABLE_SQL = """
SELECT m.kafka_partition, m.kafka_offset, m.metric_name, m.value, l."limit", m.value > l."limit" AS breach
FROM server_metrics m JOIN (VALUES ('cpu_usage', 90.0::DOUBLE), ('memory_usage', 85.0::DOUBLE)) l(metric_name, "limit")
  ON l.metric_name = m.metric_name
"""


# ------------------------------------------------------------ host metrics

def _hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "host_metrics")


def field_threshold_alerts_of(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Alert when the field named by the metric's rule is above the rule's text threshold."""
    r = broadcast_if_small(rules.select(F.col("id").alias("rule_id"), "name", "measurement",
                                        finite_number(F.trim("thresholds")).alias("threshold")))
    joined = readings.join(r, "name").withColumn("value", map_number(F.col("fields"), F.col("measurement")))
    return joined.filter(F.col("value").isNotNull() & F.col("threshold").isNotNull()
                         & (F.col("value") > F.col("threshold"))).select(
        "name", "timestamp", F.try_element_at("tags", F.lit("cluster_name")).alias("cluster_name"),
        F.try_element_at("tags", F.lit("host_ip")).alias("host_ip"), "measurement", "value", "threshold", "rule_id")


def field_threshold_alerts_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose rule field is above the rule's threshold, as one batch job."""
    return field_threshold_alerts_of(_hosts(spark, data_dir), read_table(spark, data_dir, "field_rules"))


def field_threshold_alerts(spark: SparkSession, data_dir: str, reload_s: float = 60.0) -> DataFrame:
    """The same alerts from the stream of readings, against a rule table read anew every ``reload_s`` seconds."""
    root = scratch_dir(spark, "field-alerts")
    rules = RefreshingTable(lambda: read_table(spark, data_dir, "field_rules"), reload_s)
    run_available(live_field_alerts(read_stream(spark, data_dir, "host_metrics"), rules, f"{root}/alerts", f"{root}/checkpoint"))
    return read_folder_table(spark, f"{root}/alerts").drop("batch_id")


def live_field_alerts(readings: DataFrame, rules: RefreshingTable, path: str, checkpoint: str) -> DataStreamWriter:
    """A writer raising field-threshold alerts on a reading stream against a rule table reloaded on a schedule.

    Each micro-batch takes the rule copy loaded most recently; once it is
    older than the table's interval it is read again, and the new copy
    replaces the old one entirely (rules removed from the table stop
    alerting). Alerts go to ``<path>/batch_id=<n>`` with overwrite.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        (field_threshold_alerts_of(batch, rules.current()).write.mode("overwrite")
         .parquet(f"{path.rstrip('/')}/batch_id={batch_id}"))

    return readings.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)


FIELD_THRESHOLD_ALERTS_SQL = """
WITH r AS (SELECT id AS rule_id, name, measurement, TRY_CAST(trim(thresholds) AS DOUBLE) AS threshold FROM field_rules),
j AS (SELECT h.*, r.rule_id, r.measurement, r.threshold, TRY_CAST(h.fields[r.measurement] AS DOUBLE) AS value
      FROM host_metrics h JOIN r ON r.name = h.name)
SELECT name, timestamp, tags['cluster_name'] AS cluster_name, tags['host_ip'] AS host_ip, measurement, value,
       threshold, rule_id
FROM j WHERE isfinite(value) AND isfinite(threshold) AND value > threshold
"""


def broadcast_enrich_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field-threshold alerts with their active notification targets; unmatched alerts dropped."""
    alerts = field_threshold_alerts_batch(spark, data_dir)
    targets = broadcast_if_small(read_table(spark, data_dir, "notify_targets")
                                 .filter((F.col("status") == 0) & (F.col("type") == "field_rule"))
                                 .select("type_id", "target_id"))
    return (alerts.join(targets, alerts["rule_id"].cast("string") == targets["type_id"])
            .select("name", "timestamp", "host_ip", "rule_id", "value", "target_id"))


BROADCAST_ENRICH_TARGETS_SQL = f"""
WITH a AS ({FIELD_THRESHOLD_ALERTS_SQL})
SELECT a.name, a.timestamp, a.host_ip, a.rule_id, a.value, t.target_id
FROM a JOIN notify_targets t ON t.type = 'field_rule' AND t.status = 0 AND t.type_id = CAST(a.rule_id AS VARCHAR)
"""


def alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outbox: one text message per rule alert and distinct active recipient of that rule."""
    alerts = dynamic_rule_alerts_batch(spark, data_dir)
    targets = broadcast_if_small(read_table(spark, data_dir, "notify_targets")
                                 .filter((F.col("status") == 0) & (F.col("type") == "alert_rule"))
                                 .select(F.col("type_id").alias("rule_id"), "target_id").distinct())
    content = F.format_string("[%s] rule %s: %s %s = %s (%s %s) at %s", F.col("alert_level"), F.col("rule_id"),
                              F.col("host"), F.col("metric_name"), F.col("value").cast("string"),
                              F.col("operator"), F.col("threshold").cast("string"),
                              F.date_format("alert_time", "yyyy-MM-dd HH:mm:ss"))
    outbox = message_key(alerts.join(targets, "rule_id").select(
        "kafka_partition", "kafka_offset", "rule_id", "target_id", F.lit("text").alias("msg_type"),
        content.alias("content")))
    written = save_table(spark, outbox, scratch_dir(spark, "alert-outbox"))
    return written.drop("msg_key")


def message_key(outbox: DataFrame) -> DataFrame:
    """A stable key per outbox row, so receivers can drop repeats of at-least-once sends."""
    return outbox.withColumn("msg_key", F.sha2(F.concat_ws("|", "kafka_partition", "kafka_offset", "rule_id",
                                                           "target_id"), 256))


def host_gauges_of(readings: DataFrame) -> DataFrame:
    """cpu, mem, swap and load readings with both host tags, as typed gauge columns."""
    d = readings.filter(F.col("name").isin("cpu", "mem", "swap", "load")
                        & F.map_contains_key("tags", "cluster_name") & F.map_contains_key("tags", "host_ip"))
    used = map_number(F.col("fields"), "usedPercent")
    return d.select(
        F.col("tags")["cluster_name"].alias("cluster_name"), F.col("tags")["host_ip"].alias("host_ip"),
        "name", "timestamp",
        F.when(F.col("name") == "cpu", used).alias("cpu_used_percent"),
        F.when(F.col("name") == "mem", used).alias("mem_used_percent"),
        F.when(F.col("name") == "swap", used).alias("swap_used_percent"),
        *[F.when(F.col("name") == "load", map_number(F.col("fields"), k)).alias(k) for k in ("load1", "load5", "load15")])


def host_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed gauge columns per host reading."""
    return host_gauges_of(_hosts(spark, data_dir))


def _num(expr: str) -> str:
    return f"CASE WHEN isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END"


HOST_GAUGES_SQL = f"""
SELECT tags['cluster_name'] AS cluster_name, tags['host_ip'] AS host_ip, name, timestamp,
       CASE WHEN name = 'cpu' THEN {_num("fields['usedPercent']")} END AS cpu_used_percent,
       CASE WHEN name = 'mem' THEN {_num("fields['usedPercent']")} END AS mem_used_percent,
       CASE WHEN name = 'swap' THEN {_num("fields['usedPercent']")} END AS swap_used_percent,
       CASE WHEN name = 'load' THEN {_num("fields['load1']")} END AS load1,
       CASE WHEN name = 'load' THEN {_num("fields['load5']")} END AS load5,
       CASE WHEN name = 'load' THEN {_num("fields['load15']")} END AS load15
FROM host_metrics
WHERE name IN ('cpu', 'mem', 'swap', 'load') AND map_contains(tags, 'cluster_name') AND map_contains(tags, 'host_ip')
"""


def outage_alerts(spark: SparkSession, data_dir: str, delay_ms: int = 10_000, limit: int = 61) -> DataFrame:
    """Repeated outage alerts while a host is silent, and one recovery when it reports again.

    Per host, consecutive distinct reading times a < b give alerts at
    ``a + k * delay`` (k = 1..limit) strictly before b, and a recovery at b if
    any alert fell. After the last reading, alerts run up to the table's
    latest time. The last cpu and mem usage at or before ``a`` ride along.
    """
    gauges = host_gauges(spark, data_dir)
    as_of = _hosts(spark, data_dir).select(F.max("timestamp")).scalar()
    return outage_alerts_of(gauges, as_of, delay_ms, limit)


def outage_alerts_of(gauges: DataFrame, as_of: int | Column, delay_ms: int = 10_000,
                     limit: int = 61) -> DataFrame:
    """Outage and recovery alerts from typed host gauges, with alerts after each host's last reading
    running up to ``as_of`` (epoch ms, a number or a scalar column)."""
    if not isinstance(as_of, Column):
        as_of = F.lit(as_of)
    host = ["cluster_name", "host_ip"]
    times = gauges.groupBy(*host, "timestamp").agg(F.max("cpu_used_percent").alias("cpu"),
                                                   F.max("mem_used_percent").alias("mem"))
    hour = F.floor(F.col("timestamp") / HOUR_MS)
    located = neighbor_row(times, host, ["timestamp"], hour, ["timestamp"], "next", "next_")
    located = running_last(located.withColumnRenamed("next_timestamp", "next_ts"), host, ["timestamp"], hour,
                           ["cpu", "mem"], "last_")
    gaps = (located.withColumnRenamed("last_cpu", "cpu_used").withColumnRenamed("last_mem", "mem_used")
            .withColumn("__end", F.coalesce(F.col("next_ts"), as_of))
            .withColumn("__kmax", F.least(F.lit(limit), F.floor((F.col("__end") - F.col("timestamp") - 1) / delay_ms)))
            .filter(F.col("__kmax") >= 1))
    outages = gaps.select(*host, F.lit("outage").alias("kind"),
                          F.explode(F.sequence(F.lit(1), F.col("__kmax").cast("int"))).alias("k"),
                          "timestamp", "cpu_used", "mem_used").withColumn(
        "alert_time", event_time(F.col("timestamp") + F.col("k") * delay_ms))
    recoveries = gaps.filter(F.col("next_ts").isNotNull()).select(
        *host, F.lit("recovery").alias("kind"), F.lit(None).cast("int").alias("k"), "timestamp", "cpu_used",
        "mem_used", event_time("next_ts").alias("alert_time"))
    return outages.unionByName(recoveries).select(
        *host, "kind", "alert_time", "k", event_time("timestamp").alias("last_seen"), "cpu_used", "mem_used")


def live_outage_alerts(readings: DataFrame, delay: str = "1 minute", every_ms: int = 10_000,
                       limit: int = 61) -> DataFrame:
    """Outage and recovery alerts of a stream of host readings, fired on event time.

    Readings wait per host until the watermark (``delay`` behind the latest
    reading) passes them; an outage alert for ``last + k * every_ms`` fires
    once the watermark passes that time with no reading in between, and the
    next reading emits the recovery. For the gaps the watermark has closed
    the rows equal the batch job's; the batch job also closes the last gap at
    the table's latest time.
    """
    gauges = host_gauges_of(readings).select("cluster_name", "host_ip", "timestamp",
                                             F.col("cpu_used_percent").alias("cpu"),
                                             F.col("mem_used_percent").alias("mem"))
    alerts = silence_alerts(gauges, ["cluster_name", "host_ip"], "timestamp", every_ms, limit, delay)
    return alerts.select("cluster_name", "host_ip", "kind", event_time("alert_ms").alias("alert_time"), "k",
                         event_time("last_ms").alias("last_seen"), "cpu_used", "mem_used")


OUTAGE_ALERTS_SQL = f"""
WITH g AS ({HOST_GAUGES_SQL}),
t AS (SELECT cluster_name, host_ip, timestamp, max(cpu_used_percent) AS cpu, max(mem_used_percent) AS mem
      FROM g GROUP BY ALL),
w AS (
  SELECT *, lead(timestamp) OVER (PARTITION BY cluster_name, host_ip ORDER BY timestamp) AS next_ts,
         last(cpu IGNORE NULLS) OVER (PARTITION BY cluster_name, host_ip ORDER BY timestamp
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cpu_used,
         last(mem IGNORE NULLS) OVER (PARTITION BY cluster_name, host_ip ORDER BY timestamp
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mem_used
  FROM t
),
e AS (SELECT *, coalesce(next_ts, (SELECT max(timestamp) FROM host_metrics)) AS end_ts FROM w),
o AS (
  SELECT e.*, k FROM e, range(1, 62) r(k) WHERE timestamp + k * 10000 < end_ts
)
SELECT cluster_name, host_ip, 'outage' AS kind, epoch_ms(timestamp + k * 10000) AS alert_time, CAST(k AS INTEGER) AS k,
       epoch_ms(timestamp) AS last_seen, cpu_used, mem_used FROM o
UNION ALL
SELECT cluster_name, host_ip, 'recovery', epoch_ms(next_ts), NULL, epoch_ms(timestamp), cpu_used, mem_used
FROM e WHERE next_ts IS NOT NULL AND timestamp + 10000 < next_ts
"""


def metric_points_export(spark: SparkSession, data_dir: str, batch_size: int = 5000,
                         max_request_bytes: int = 5 * 1024 * 1024) -> DataFrame:
    """Host readings as time-series points, sent to the metrics store in batches; a blank measurement fails.

    Points go out in requests of at most ``batch_size`` lines, retried on
    failure; requests that keep failing are kept as dead letters. The points
    are returned.
    """
    d = _hosts(spark, data_dir)
    blank = F.col("name").isNull() | (F.trim("name") == "")
    if not d.filter(blank).isEmpty():
        raise ValueError("a metric point needs a measurement name")
    points = d.select("name", "timestamp",
                      point_line(F.col("name"), F.col("tags"), F.col("fields"), F.col("timestamp")).alias("line"))
    root = scratch_dir(spark, "metric-points")
    store = FolderStore(f"{root}/store", max_request_bytes=max_request_bytes, payload_col="line", index_col=None)
    save_dead_letters(bulk_write(points, store, "line", batch_size=batch_size), f"{root}/dead")
    return points


def filter_cluster_tag(spark: SparkSession, data_dir: str, cluster: str = "core") -> DataFrame:
    """Readings whose tags name the given cluster."""
    return (_hosts(spark, data_dir).filter(F.try_element_at("tags", F.lit("cluster_name")) == cluster)
            .select("name", "timestamp", F.try_element_at("tags", F.lit("host_ip")).alias("host_ip")))


FILTER_CLUSTER_TAG_SQL = """
SELECT name, timestamp, tags['host_ip'] AS host_ip FROM host_metrics WHERE tags['cluster_name'] = 'core'
"""
