"""Streaming jobs over the event tables: keyed timers, saved state, refreshing rule joins, bulk loads.

Each job reads its table as a stream, runs until it has caught up with the
input and returns what it wrote, read back as a table. Checkpoints and
output folders go under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.operators.aggregate import extreme_row
from streamfold.plans.logs import index_documents, triage
from streamfold.session import scratch_dir
from streamfold.sources.tables import read_stream, read_table
from streamfold.streaming.refresh import RefreshingTable, refreshing_join
from streamfold.streaming.runner import run_available, use_rocksdb_state
from streamfold.streaming.sinks import bulk_write, FolderStore, save_dead_letters
from streamfold.streaming.state import inactivity_spans, read_state

IDLE_GAP_MS = 30 * 60 * 1000
IDLE_DELAY = "10 minutes"


def idle_visitors_of(stream: DataFrame, gap_ms: int = IDLE_GAP_MS, delay: str = IDLE_DELAY) -> DataFrame:
    """Per visitor, one row when they fall idle: ``gap_ms`` of event time without a page view."""
    visits = stream.filter(F.col("user_id").isNotNull())
    return inactivity_spans(visits, ["user_id"], "timestamp", gap_ms, delay)


def keyed_process(spark: SparkSession, data_dir: str, gap_ms: int = IDLE_GAP_MS,
                  delay: str = IDLE_DELAY) -> DataFrame:
    """Idle-visitor notices from keyed state and event-time timers over the page stream.

    Each visitor's open spans of activity live in keyed state; an event-time
    timer per span fires once the watermark (largest time seen minus
    ``delay``) passes the span's last view plus ``gap_ms`` and emits the span
    with its number of views. Spans still open when the stream has caught up
    stay in state and are not emitted.
    """
    use_rocksdb_state(spark)
    root = scratch_dir(spark, "idle-visitors")
    spans = idle_visitors_of(read_stream(spark, data_dir, "page_access"), gap_ms, delay)
    run_available(spans.writeStream.format("parquet").outputMode("append")
                  .option("path", f"{root}/out").option("checkpointLocation", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/out")


def read_job_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved state of a running page-view count per URL, read from its checkpoint.

    A streaming count per URL runs over the page stream until it has caught
    up; its state store then holds one row per URL with the count so far,
    which reads back as ``page_url`` and ``views``.
    """
    root = scratch_dir(spark, "url-counts")
    counts = read_stream(spark, data_dir, "page_access").groupBy("page_url").agg(F.count(F.lit(1)).alias("views"))
    run_available(counts.writeStream.format("noop").outputMode("update")
                  .option("checkpointLocation", f"{root}/checkpoint"))
    state = read_state(spark, f"{root}/checkpoint")
    buffer = state.schema["value"].dataType.fieldNames()[0]
    return state.select(F.col("key.page_url").alias("page_url"), F.col("value").getField(buffer).alias("views"))


READ_JOB_STATE_SQL = "SELECT page_url, count(*) AS views FROM page_access GROUP BY page_url"


def current_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule table as it stands: the latest version of each rule, enabled rules only."""
    rules = read_table(spark, data_dir, "alert_rules").dropDuplicates()
    latest = extreme_row(rules, ["rule_id"], F.struct("updated_at", "rule_name", "operator", "threshold"),
                         ["metric_name", "operator", "threshold", "alert_level", "enabled", "updated_at"])
    return latest.filter(F.col("enabled")).drop("enabled")


def breached(op, value, threshold):
    """GT, GTE, LT and LTE compare the value with the threshold; any other operator never fires."""
    return F.coalesce(F.when(op == "GT", value > threshold).when(op == "GTE", value >= threshold)
                      .when(op == "LT", value < threshold).when(op == "LTE", value <= threshold)
                      .otherwise(F.lit(False)), F.lit(False))


def refreshing_rule_join(spark: SparkSession, data_dir: str, every_s: float = 60.0) -> DataFrame:
    """Metric readings joined with the rule table, re-read whenever the loaded copy is ``every_s`` old.

    Each micro-batch of readings meets every current rule on its metric and
    is marked ``breached`` when the rule's comparison holds.
    """
    root = scratch_dir(spark, "rule-join")
    table = RefreshingTable(lambda: current_rules(spark, data_dir).select(
        "rule_id", "metric_name", "operator", "threshold", "alert_level"), every_s)
    readings = read_stream(spark, data_dir, "server_metrics").select(
        "kafka_partition", "kafka_offset", "host", "metric_name", "value", "timestamp")

    def finish(joined: DataFrame) -> DataFrame:
        return joined.withColumn("breached", breached(F.col("operator"), F.col("value"), F.col("threshold")))

    run_available(refreshing_join(readings, table, ["metric_name"], f"{root}/out", f"{root}/checkpoint",
                                  finish=finish))
    out = spark.read.parquet(f"{root}/out")
    return out.select("kafka_partition", "kafka_offset", "host", "metric_name", "value", "timestamp",
                      "rule_id", "operator", "threshold", "alert_level", "breached")


REFRESHING_RULE_JOIN_SQL = """
WITH r AS (
  SELECT rule_id, arg_max(metric_name, (updated_at, rule_name, operator, threshold)) AS metric_name,
         arg_max(operator, (updated_at, rule_name, operator, threshold)) AS operator,
         arg_max(threshold, (updated_at, rule_name, operator, threshold)) AS threshold,
         arg_max(alert_level, (updated_at, rule_name, operator, threshold)) AS alert_level,
         arg_max(enabled, (updated_at, rule_name, operator, threshold)) AS enabled
  FROM (SELECT DISTINCT * FROM alert_rules) GROUP BY rule_id
)
SELECT m.kafka_partition, m.kafka_offset, m.host, m.metric_name, m.value, m.timestamp, r.rule_id, r.operator,
       r.threshold, r.alert_level,
       coalesce(CASE r.operator WHEN 'GT' THEN m.value > r.threshold WHEN 'GTE' THEN m.value >= r.threshold
                WHEN 'LT' THEN m.value < r.threshold WHEN 'LTE' THEN m.value <= r.threshold ELSE false END,
                false) AS breached
FROM server_metrics m JOIN r ON r.metric_name = m.metric_name WHERE r.enabled
"""


def bulk_write_dead_letter(spark: SparkSession, data_dir: str, batch_size: int = 2000,
                           max_request_bytes: int = 5 * 1024 * 1024, retries: int = 3) -> DataFrame:
    """Triaged log documents loaded in bulk requests, with failing batches kept as dead letters.

    Documents go to the store in requests of at most ``batch_size`` actions;
    a request the store refuses is retried ``retries`` times and then saved,
    row by row, to the dead-letter folder. The result accounts for every
    document once: ``stored`` with its request's batch key, or
    ``dead_letter`` with the last error.
    """
    root = scratch_dir(spark, "bulk-load")
    docs = index_documents(triage(read_table(spark, data_dir, "cluster_logs")))
    send = FolderStore(f"{root}/store", max_request_bytes=max_request_bytes, id_col="doc_id")
    save_dead_letters(bulk_write(docs, send, "doc_id", batch_size=batch_size, retries=retries), f"{root}/dead")
    return stored_and_dead(spark, f"{root}/store", f"{root}/dead")


def stored_and_dead(spark: SparkSession, store: str, dead: str) -> DataFrame:
    """Every document of a bulk load with its outcome, read back from the store and the dead letters."""
    actions = (spark.read.text(store).withColumn("__file", F.input_file_name())
               .filter(F.col("value").startswith('{"index"'))
               .select(F.get_json_object("value", "$.index._id").alias("doc_id"),
                       F.get_json_object("value", "$.index._index").alias("index"),
                       F.lit("stored").alias("status"),
                       F.regexp_extract("__file", r"([^/]+)\.ndjson$", 1).alias("batch_key"),
                       F.lit(None).cast("string").alias("error")))
    failed = spark.read.schema("doc_id string, index string, batch_key string, error string").json(dead)
    return actions.unionByName(failed.select("doc_id", "index", F.lit("dead_letter").alias("status"),
                                             "batch_key", "error"))
