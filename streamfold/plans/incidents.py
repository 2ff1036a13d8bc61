"""Incidents: runs of alerts of one rule on one host, with a notice when each starts and when it ends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.operators.scan import running_aggregate
from streamfold.operators.windows import event_time
from streamfold.plans.metrics import HOUR_MS, LATEST, RULE_VERSIONS_SQL, rule_versions, tested_readings
from streamfold.session import scratch_dir
from streamfold.sources.tables import read_table, save_table


def fold_incidents(tested: DataFrame, chunk_ms: int = HOUR_MS) -> DataFrame:
    """One row per maximal run of firing readings of a rule on a host.

    ``tested`` has a row per reading and rule that tests it, with ``fires``. A
    run is named by the number of calm readings before it, counted hour by
    hour, and the calm reading that ends it joins its group: so one grouping
    gives start, end and recovery, and neither a busy host nor a long incident gathers in one task.
    """
    calm = (~F.col("fires")).cast("bigint")
    runs = running_aggregate(tested, ["host", "rule_id"], LATEST, calm, "calm", chunk=F.floor(F.col("timestamp") / chunk_ms))
    time = F.col("timestamp")
    found = (runs.groupBy("host", "rule_id", (F.col("calm") - calm).alias("run"))
             .agg(F.min(F.when(F.col("fires"), F.struct(*LATEST, "metric_name"))).alias("first"),
                  F.max(F.when(F.col("fires"), time)).alias("last"), F.min(F.when(~F.col("fires"), time)).alias("calm_at"),
                  F.count_if("fires").alias("alerts")))
    return found.filter("alerts > 0").select(
        "first.kafka_partition", "first.kafka_offset", "rule_id", "host", "first.metric_name",
        event_time(F.col("first.timestamp")).alias("opened_at"), event_time("last").alias("last_alert_at"),
        event_time("calm_at").alias("recovered_at"), "alerts")


def incident_notices(incidents: DataFrame) -> DataFrame:
    """One notice when an incident opens and one when it recovers, keyed by the incident's first reading and rule."""
    def notice(kind: str, at: str) -> Column:
        return F.struct(F.lit(kind).alias("notice"), F.col(at).alias("notice_time"))

    both = F.array(notice("OPENED", "opened_at"), notice("RECOVERED", "recovered_at"))
    return (incidents.select("kafka_partition", "kafka_offset", "rule_id", "host", "metric_name", F.inline(both))
            .filter(F.col("notice_time").isNotNull()))


def alert_incidents(spark: SparkSession, data_dir: str, notices_path: str | None = None) -> DataFrame:
    """Fold the alerts of every host and rule into incidents and write their notices to ``notices_path``."""
    readings = read_table(spark, data_dir, "server_metrics").filter(F.col("value").isNotNull())
    found = save_table(spark, fold_incidents(tested_readings(readings, rule_versions(spark, data_dir))), scratch_dir(spark, "incidents"))
    save_table(spark, incident_notices(found), notices_path or scratch_dir(spark, "incident-notices"))
    return found


ALERT_INCIDENTS_SQL = f"""
WITH v AS ({RULE_VERSIONS_SQL}),
m AS (SELECT *, make_timestamptz(timestamp * 1000) AS t FROM server_metrics WHERE value IS NOT NULL),
e AS (
  SELECT m.*, v.rule_id, CASE v.operator WHEN 'GT' THEN value > threshold WHEN 'GTE' THEN value >= threshold WHEN 'LT' THEN value < threshold
                                         WHEN 'LTE' THEN value <= threshold ELSE false END IS TRUE AS fires
  FROM m JOIN v ON v.metric_name = m.metric_name AND v.updated_at <= m.t AND (v.valid_until IS NULL OR m.t < v.valid_until)
  WHERE v.enabled
),
n AS (
  SELECT *, lead(timestamp) OVER w AS later, row_number() OVER w - row_number() OVER (
    PARTITION BY host, rule_id, fires ORDER BY timestamp, kafka_partition, kafka_offset) AS run
  FROM e WINDOW w AS (PARTITION BY host, rule_id ORDER BY timestamp, kafka_partition, kafka_offset)
)
SELECT arg_min(kafka_partition, (timestamp, kafka_partition, kafka_offset)) AS kafka_partition,
       arg_min(kafka_offset, (timestamp, kafka_partition, kafka_offset)) AS kafka_offset, rule_id, host,
       arg_min(metric_name, (timestamp, kafka_partition, kafka_offset)) AS metric_name, epoch_ms(min(timestamp)) AS opened_at,
       epoch_ms(max(timestamp)) AS last_alert_at, epoch_ms(CASE WHEN count(later) = count(*) THEN max(later) END) AS recovered_at,
       count(*) AS alerts
FROM n WHERE fires GROUP BY host, rule_id, run
"""
