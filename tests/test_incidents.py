"""Incidents and their notices on readings made up for the test, and lookups that hang."""

from __future__ import annotations

import random
import time

from streamfold.plans.incidents import fold_incidents, incident_notices
from streamfold.plans.metrics import lookup_rules
from streamfold.session import scratch_dir

HOUR = 3_600_000


def test_incidents_across_hours_equal_a_plain_version(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["a", "b", None]), rng.choice(["r1", "r2"]), rng.randrange(0, 12 * HOUR, HOUR // 4), 0, n, "cpu", rng.random() < 0.7)
            for n in range(400)]
    wanted, open_runs = set(), {}
    for host, rule, at, _, offset, _, fires in sorted(rows, key=lambda r: r[2:5]):
        key = host, rule
        if fires:
            first, opened, _, n = open_runs.get(key, (offset, at, at, 0))
            open_runs[key] = first, opened, at, n + 1
        elif key in open_runs:
            wanted.add((*key, *open_runs.pop(key), at))
    wanted |= {(*key, *run, None) for key, run in open_runs.items()}
    tested = spark.createDataFrame(rows, "host string, rule_id string, timestamp long, kafka_partition int, kafka_offset long, "
                                         "metric_name string, fires boolean")
    found = fold_incidents(tested, chunk_ms=HOUR)
    millis = [f"unix_millis({c}) AS {c}" for c in ("opened_at", "last_alert_at", "recovered_at")]
    got = [tuple(r) for r in found.selectExpr("host", "rule_id", "kafka_offset", *millis[:2], "alerts", millis[2]).collect()]
    assert len(got) == len(wanted) and set(got) == wanted

    notices = incident_notices(found).groupBy("notice").count().collect()
    assert dict(map(tuple, notices)) == {"OPENED": len(wanted), "RECOVERED": sum(r[-1] is not None for r in wanted)}


def test_a_lookup_that_hangs_is_reported(spark, sf0001):
    def fetch(metric):
        if metric == "cpu_usage":
            time.sleep(20)
        return [{"metric_name": metric, "rule_id": "r", "enabled": True, "threshold": None}] if metric != "qps" else []

    failed = scratch_dir(spark, "test-lookups")
    rows = lookup_rules(spark, sf0001, fetch, timeout_s=1.0, failed_path=failed)
    readings = spark.read.parquet(f"{sf0001}/server_metrics.parquet")
    assert rows.count() == readings.filter("metric_name NOT IN ('cpu_usage', 'qps')").count() > 0
    assert [tuple(r) for r in spark.read.parquet(failed).collect()] == [("cpu_usage", "timeout")]
