"""Jobs whose results SQL can't state in full: messages, documents, points, estimates and predictions."""

from __future__ import annotations

import json
import math

import numpy as np

from streamfold.plans import logs, metrics, orders, pages
from tests.compare import assert_same_rows, duckdb_rows


def _dicts(data_dir: str, sql: str) -> list[dict]:
    columns, rows = duckdb_rows(data_dir, sql)
    return [dict(zip(columns, row)) for row in rows]


def test_hashed_ids_keep_the_same_events(spark, sf0001):
    assert_same_rows(pages.dedup_hashed_ids(spark, sf0001), sf0001,
                     f"SELECT event_id, timestamp, kafka_partition, kafka_offset FROM ({pages.DEDUP_PAGE_EVENTS_SQL})")


def test_visitor_estimates_are_close(spark, sf0001):
    exact = {(r["day"], r["page_url"]): r["uv"] for r in _dicts(sf0001, pages.DAILY_UV_SQL)}
    got = {(r["day"], r["page_url"]): r["uv_estimate"] for r in pages.daily_uv_approx(spark, sf0001).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())


def test_one_message_per_alert_and_recipient(spark, sf0001):
    sql = f"""SELECT DISTINCT a.kafka_partition, a.kafka_offset, a.rule_id, t.target_id, a.host, a.metric_name
              FROM ({metrics.DYNAMIC_RULE_ALERTS_SQL}) a
              JOIN notify_targets t ON t.type = 'alert_rule' AND t.status = 0 AND t.type_id = a.rule_id"""
    wanted = {tuple(r.values())[:4]: r for r in _dicts(sf0001, sql)}
    got = {tuple(r)[:4]: r for r in metrics.alert_messages(spark, sf0001).collect()}
    assert got.keys() == wanted.keys() and wanted
    for key, row in got.items():
        assert row["msg_type"] == "text"
        assert all(wanted[key][c] in row["content"] for c in ("rule_id", "host", "metric_name"))


def _number(text: str) -> bool:
    try:
        return math.isfinite(float(text)) and text.strip() == text and "_" not in text
    except ValueError:
        return False


def test_metric_points(spark, sf0001):
    rows = _dicts(sf0001, "SELECT name, timestamp, map_entries(tags) AS tags, map_entries(fields) AS fields FROM host_metrics")
    wanted = []
    for row in rows:
        tags = "".join(f",{t['key']}={t['value']}" for t in sorted(row["tags"], key=lambda t: t["key"]))
        fields = ",".join(f"{f['key']}={f['value']}" if _number(f["value"]) else f"{f['key']}=\"{f['value']}\""
                          for f in sorted(row["fields"], key=lambda f: f["key"]))
        wanted.append((row["name"], row["timestamp"], f"{row['name']}{tags} {fields} {row['timestamp']}"))
    assert sorted(map(tuple, metrics.metric_points_export(spark, sf0001).collect())) == sorted(wanted)


def test_index_documents(spark, sf0001):
    triaged = f"""SELECT DISTINCT t.id, t.source, t.log_ms, t.content, strftime(t.log_time, '%Y.%m.%d') AS day, to_json(c.tags) AS tags
                  FROM ({logs.TRIAGE_LOGS_SQL}) t JOIN cluster_logs c ON c.id = t.id"""
    wanted = {}
    for r in _dicts(sf0001, triaged):
        tags = {k: v for k, v in json.loads(r["tags"]).items() if v is not None}
        wanted[r["id"]] = (f"cluster-warn-logs-{r['day']}", {"source": r["source"], "log_ms": r["log_ms"], "content": r["content"], "tags": tags})
    got = logs.index_log_documents(spark, sf0001).collect()
    assert {r["doc_id"]: (r["index"], json.loads(r["document"])) for r in got} == wanted and len(got) == len(wanted) > 0


def test_order_messages(spark, sf0001):
    clean = _dicts(sf0001, orders.CLEAN_ROWS_SQL)
    got = {(r["kafka_partition"], r["kafka_offset"]): (r["key"], json.loads(r["value"])) for r in orders.publish_order_json(spark, sf0001).collect()}
    assert got.keys() == {(r["kafka_partition"], r["kafka_offset"]) for r in clean} and clean
    for row in clean:
        key, value = got[row["kafka_partition"], row["kafka_offset"]]
        assert key == row["order_id"]
        assert value == {c: row[c] for c in orders.ORDER_COLUMNS if row[c] is not None}
