"""Streaming operators on small tables built here: timers, exactly-once sinks, early results,
refreshing joins, bulk loads with dead letters, saved state and key-range scans."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamfold.functions.metrics import finite_number
from streamfold.session import scratch_dir
from streamfold.sources.files import read_csv, write_csv
from streamfold.sources.stores import cells_to_rows, scan_key_ranges
from streamfold.streaming.early import emit_early, final_counts, windowed_updates
from streamfold.streaming.refresh import RefreshingTable, refreshing_join
from streamfold.streaming.runner import run_available, run_caught_up, use_rocksdb_state
from streamfold.streaming.sinks import (bulk_write, FolderStore, read_folder_table, save_dead_letters,
                                        write_once)
from streamfold.streaming.state import chunk_spans, inactivity_spans, merge_spans, read_state

MIN = 60_000
BASE = 1_772_409_600_000  # 2026-03-02 00:00 UTC; event times at the epoch would sit on the initial watermark


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _write_files(folder: str, frames: list[pd.DataFrame]) -> None:
    os.makedirs(_local(folder), exist_ok=True)
    for i, pdf in enumerate(frames):
        pdf.to_parquet(f"{_local(folder)}/part-{i:05d}.parquet", index=False, coerce_timestamps="us")
        os.utime(f"{_local(folder)}/part-{i:05d}.parquet", (1_000_000 + i, 1_000_000 + i))


def _spans_brute(ts: list[int], gap: int) -> list[tuple[int, int, int]]:
    out: list[list[int]] = []
    for t in sorted(ts):
        if out and t - out[-1][1] <= gap:
            out[-1][1] = t
            out[-1][2] += 1
        else:
            out.append([t, t, 1])
    return [tuple(s) for s in out]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2_000), max_size=30), max_size=5), st.integers(0, 200))
def test_span_folding_matches_brute_force(chunks, gap):
    spans: list[tuple[int, int, int]] = []
    for chunk in chunks:
        spans = merge_spans(spans + chunk_spans(np.array(chunk, dtype=np.int64), gap), gap)
    assert spans == _spans_brute([t for c in chunks for t in c], gap)


@pytest.mark.parametrize("engine", ["group_state", "processor"])
def test_inactivity_timers_match_session_windows(spark, engine):
    use_rocksdb_state(spark)
    root = scratch_dir(spark, "test-idle")
    rows = [(u, BASE + t) for u, t in [
        ("u1", 0), ("u1", 4 * MIN), ("u1", 9 * MIN), ("u1", 20 * MIN), ("u2", MIN), ("u2", 6 * MIN),
        ("u3", 30 * MIN), ("u1", 21 * MIN), ("u2", 40 * MIN), ("u2", 45 * MIN)]]
    files = [pd.DataFrame(rows[:4], columns=["user_id", "timestamp"]),
             pd.DataFrame(rows[4:8], columns=["user_id", "timestamp"]),
             pd.DataFrame(rows[8:], columns=["user_id", "timestamp"]),
             # a far-future row, made up for the test, moves the watermark past every open span
             pd.DataFrame([("zz", BASE + 10_000 * MIN)], columns=["user_id", "timestamp"])]
    _write_files(f"{root}/src", files)
    stream = (spark.readStream.schema("user_id string, timestamp long").option("maxFilesPerTrigger", "1")
              .parquet(f"{root}/src"))
    spans = inactivity_spans(stream, ["user_id"], "timestamp", 5 * MIN, "0 seconds", engine=engine)
    run_available(spans.writeStream.format("parquet").option("path", f"{root}/out")
                  .option("checkpointLocation", f"{root}/cp"))
    got = sorted(tuple(r) for r in spark.read.parquet(f"{root}/out").filter("user_id <> 'zz'").collect())

    batch = spark.createDataFrame(rows, "user_id string, timestamp long").withColumn(
        "t", F.timestamp_millis("timestamp"))
    want = (batch.groupBy("user_id", F.session_window("t", "5 minutes")).agg(
        F.min("timestamp").alias("a"), F.max("timestamp").alias("b"), F.count(F.lit(1)).alias("n"))
        .select("user_id", "a", "b", "n", (F.col("b") + 5 * MIN).alias("c")))
    assert got == sorted(tuple(r) for r in want.collect())
    assert ("u1", BASE, BASE + 9 * MIN, 3, BASE + 14 * MIN) in got


def test_many_keys_share_few_states(spark):
    """Long numbers and null as keys, made up for the test, come back as they are."""
    root = scratch_dir(spark, "test-groups")
    keys = [None, *[(1 << 60) + i for i in range(30)]]
    rows = [(k, BASE + m * MIN) for k in keys for m in (0, 4, 20)]
    for part in (rows, [(1, BASE + 10_000 * MIN)]):
        spark.createDataFrame(part, "key long, timestamp long").coalesce(1).write.mode("append").parquet(f"{root}/src")
    stream = spark.readStream.schema("key long, timestamp long").option("maxFilesPerTrigger", "1").parquet(f"{root}/src")
    spans = inactivity_spans(stream, ["key"], "timestamp", 5 * MIN, "20000 minutes", groups=4)
    query = run_available(spans.writeStream.format("noop").option("checkpointLocation", f"{root}/open"))
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 4
    spans = inactivity_spans(stream, ["key"], "timestamp", 5 * MIN, "0 seconds", groups=4)
    run_available(spans.writeStream.format("parquet").option("path", f"{root}/out").option("checkpointLocation", f"{root}/cp"))
    got = [tuple(r) for r in spark.read.parquet(f"{root}/out").select("key", "span_start", "span_end", "events").collect()]
    assert len(got) == 62 and set(got) == {(k, BASE + a * MIN, BASE + b * MIN, n) for k in keys for a, b, n in ((0, 4, 2), (20, 20, 1))}


def test_saved_state_reads_back_as_counts(spark):
    root = scratch_dir(spark, "test-state")
    _write_files(f"{root}/src", [pd.DataFrame({"k": ["a", "b", "a", None]}), pd.DataFrame({"k": ["a"]})])
    stream = spark.readStream.schema("k string").option("maxFilesPerTrigger", "1").parquet(f"{root}/src")
    run_available(stream.groupBy("k").count().writeStream.format("noop").outputMode("update")
                  .option("checkpointLocation", f"{root}/cp"))
    state = read_state(spark, f"{root}/cp")
    got = sorted((r["key"]["k"] or "", r["value"][0]) for r in state.collect())
    assert got == [("", 1), ("a", 3), ("b", 1)]


def test_file_sink_restart_writes_each_row_once(spark):
    root = scratch_dir(spark, "test-once")
    frames = [pd.DataFrame({"id": range(i * 10, i * 10 + 10)}) for i in range(4)]
    _write_files(f"{root}/src", frames[:2])

    def writer():
        s = spark.readStream.schema("id long").option("maxFilesPerTrigger", "1").parquet(f"{root}/src")
        return write_once(s, f"{root}/table", f"{root}/cp")

    run_available(writer())
    run_available(writer())
    for i, pdf in enumerate(frames[2:], start=2):
        pdf.to_parquet(f"{_local(root)}/src/part-{i:05d}.parquet", index=False)
    run_available(writer())
    ids = [r[0] for r in read_folder_table(spark, f"{root}/table").collect()]
    assert sorted(ids) == list(range(40))


def test_early_results_emit_partials_then_final(spark):
    root = scratch_dir(spark, "test-early")
    hour = 60 * MIN
    frames = [pd.DataFrame({"k": ["a", "a", "b"], "ts": [0, MIN, 2 * MIN]}),
              pd.DataFrame({"k": ["a", "b"], "ts": [30 * MIN, 40 * MIN]}),
              pd.DataFrame({"k": ["a"], "ts": [hour + MIN]})]
    _write_files(f"{root}/src", frames)
    stream = (spark.readStream.schema("k string, ts long").option("maxFilesPerTrigger", "1")
              .parquet(f"{root}/src").withColumn("t", F.timestamp_millis("ts")))
    updates = windowed_updates(stream, ["k"], "t", "1 hour", "2 hours", [F.count(F.lit(1)).alias("n")])
    run_caught_up(emit_early(updates, f"{root}/emitted", f"{root}/cp", "100 milliseconds").start())
    emitted = spark.read.parquet(f"{root}/emitted")
    first_hour_a = sorted(r["n"] for r in emitted.filter("k = 'a' AND window_start = timestamp'1970-01-01 00:00:00'")
                          .collect())
    assert first_hour_a == [2, 3]
    final = sorted((r["k"], r["n"]) for r in final_counts(emitted, ["k"]).collect())
    assert final == [("a", 1), ("a", 3), ("b", 2)]


def test_refreshing_table_reloads_after_interval(spark):
    now = [0.0]
    loads = []

    def load():
        loads.append(now[0])
        return spark.createDataFrame([(len(loads),)], "version int")

    table = RefreshingTable(load, every_s=60, clock=lambda: now[0])
    assert table.current().first()[0] == 1
    now[0] = 59.0
    assert table.current().first()[0] == 1
    now[0] = 61.0
    assert table.current().first()[0] == 2
    assert table.loads == 2


def test_refreshing_join_uses_current_rules(spark):
    root = scratch_dir(spark, "test-refresh")
    _write_files(f"{root}/src", [pd.DataFrame({"m": ["cpu", "mem", "disk"], "v": [1.0, 2.0, 3.0]})])
    rules = spark.createDataFrame([("cpu", 0.5), ("mem", 9.0)], "m string, limit double")
    stream = spark.readStream.schema("m string, v double").parquet(f"{root}/src")
    run_available(refreshing_join(stream, RefreshingTable(lambda: rules, 60), ["m"], f"{root}/out", f"{root}/cp",
                                  finish=lambda j: j.withColumn("over", F.col("v") > F.col("limit"))))
    got = sorted((r["m"], r["over"]) for r in spark.read.parquet(f"{root}/out").collect())
    assert got == [("cpu", True), ("mem", False)]


def test_bulk_write_retries_and_dead_letters(spark):
    root = scratch_dir(spark, "test-bulk")
    store = f"{root}/store"
    marker = f"{_local(root)}/flaky"
    os.makedirs(marker, exist_ok=True)

    def send(key, batch):
        ids = set(batch["id"].tolist())
        if 7 in ids:
            raise RuntimeError("store refused the batch")
        if 12 in ids and not os.path.exists(f"{marker}/{key}"):
            open(f"{marker}/{key}", "w").close()
            raise TimeoutError("transient failure")
        FolderStore(store, index_col=None, payload_col="doc", id_col="id")(key, batch)

    df = spark.createDataFrame([(i, f'{{"n": {i}}}') for i in range(25)], "id long, doc string").coalesce(1)
    save_dead_letters(bulk_write(df, send, "id", batch_size=5, retries=2, backoff_s=0.01), f"{root}/dead")
    dead = spark.read.json(f"{root}/dead").collect()
    assert sorted(r["id"] for r in dead) == [5, 6, 7, 8, 9]
    assert {r["attempts"] for r in dead} == {3}
    assert all("refused" in r["error"] for r in dead)
    lines = spark.read.text(store).filter(F.col("value").startswith('{"index"')).count()
    assert lines == 20


def test_folder_store_refuses_large_requests(tmp_path):
    send = FolderStore(str(tmp_path), max_request_bytes=50, payload_col="doc", index_col=None)
    with pytest.raises(Exception, match="limit"):
        send("k", pd.DataFrame({"doc": ["x" * 100]}))
    assert not os.listdir(tmp_path)


def test_key_range_scan_reads_each_range_once(spark):
    cells = pa.table({"row_key": ["a1", "a2", "b1", "c1", "c2", "c3"], "family": ["f"] * 6,
                      "qualifier": ["n", "n", "n", "n", "s", "n"], "value": ["1", "2", "3", "4", "x", "5"],
                      "version": [1, 1, 1, 1, 1, 2]})

    def fetch(start, end):
        import pyarrow.compute as pc

        mask = pa.array([True] * cells.num_rows)
        if start is not None:
            mask = pc.and_(mask, pc.greater_equal(cells["row_key"], start))
        if end is not None:
            mask = pc.and_(mask, pc.less(cells["row_key"], end))
        yield from cells.filter(mask).to_batches()

    schema = "row_key string, family string, qualifier string, value string, version bigint"
    scanned = scan_key_ranges(spark, [(None, "b"), ("b", "c"), ("c", None)], fetch, schema)
    assert scanned.rdd.getNumPartitions() == 3
    assert scanned.count() == 6
    rows = sorted(tuple(r) for r in cells_to_rows(scanned, "row_key", {"n": "int", "s": "string"}).collect())
    assert rows == [("a1", 1, None), ("a2", 2, None), ("b1", 3, None), ("c1", 4, None), ("c2", None, "x"),
                    ("c3", 5, None)]


def test_live_dashboard_counts_late_rows_and_restarts(spark):
    from streamfold.plans.pages import STATS_KEYS, category_minute_stats, live_page_view_stats
    from streamfold.streaming.sinks import latest_rows

    root = scratch_dir(spark, "test-dashboard")
    cols = ["user_id", "page_category", "stay_duration", "timestamp"]
    frames = [pd.DataFrame([("u1", "home", 5, BASE), ("u2", "home", None, BASE + 1000)], columns=cols),
              pd.DataFrame([("u1", "cart", -1, BASE + 3 * MIN)], columns=cols),
              # a row two hours older than everything before it, made up to arrive late
              pd.DataFrame([("u3", "home", 7, BASE + 2000), ("u3", None, 1, BASE)], columns=cols)]
    for f in frames:
        f["stay_duration"] = f["stay_duration"].astype("Int64")
    schema = "user_id string, page_category string, stay_duration long, timestamp long"

    def writer():
        s = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(f"{root}/src")
        return live_page_view_stats(s, f"{root}/table", f"{root}/cp")

    _write_files(f"{root}/src", frames[:2])
    run_available(writer())
    frames[2].to_parquet(f"{_local(root)}/src/part-00002.parquet", index=False)
    run_available(writer())
    run_available(writer())
    got = sorted(tuple(r) for r in latest_rows(spark, f"{root}/table", STATS_KEYS)
                 .select(*STATS_KEYS, "pv", "uv", "avg_stay").collect())
    batch = spark.createDataFrame(pd.concat(frames, ignore_index=True), schema)
    want = sorted(tuple(r) for r in category_minute_stats(batch).collect())
    assert got == want
    assert any(r[2] == "home" and r[3] == 3 and r[4] == 3 and r[5] == 4 for r in got)


def test_live_hot_pages_rank_closed_windows_like_batch(spark):
    from streamfold.plans.pages import live_hot_pages, top_pages

    root = scratch_dir(spark, "test-hot")
    urls = ["/a", "/b", "/c|x", "/d"]
    rows = [(urls[(i * 7) % 4] if i % 5 else "/a", BASE + i * 20_000) for i in range(60)]
    frames = [pd.DataFrame(rows[:20], columns=["page_url", "timestamp"]),
              pd.DataFrame(rows[20:40], columns=["page_url", "timestamp"]),
              pd.DataFrame(rows[40:], columns=["page_url", "timestamp"]),
              # a far-future row, made up for the test, closes every window before it
              pd.DataFrame([("/zz", BASE + 1000 * MIN)], columns=["page_url", "timestamp"])]
    _write_files(f"{root}/src", frames)
    stream = (spark.readStream.schema("page_url string, timestamp long").option("maxFilesPerTrigger", "1")
              .parquet(f"{root}/src"))
    run_available(live_hot_pages(stream, f"{root}/out", f"{root}/cp", delay="0 seconds", n=2))
    got = sorted(tuple(r) for r in spark.read.parquet(f"{root}/out").drop("batch_id").collect())
    batch = spark.createDataFrame(rows, "page_url string, timestamp long")
    want = sorted(tuple(r) for r in top_pages(batch, 2).collect())
    assert got == want and len(got) > 10


def test_live_error_bursts_match_batch_for_out_of_order_rows(spark):
    from streamfold.plans.logs import error_bursts_of, live_error_bursts

    root = scratch_dir(spark, "test-bursts")
    cols = ["service_name", "level", "timestamp", "log_id"]
    # made-up log rows: twelve errors at 55..66 s for svc-a, arriving in shuffled files
    base = BASE + 55_000
    a = [("svc-a", "ERROR", base + i * 1000, f"a{i:02d}") for i in range(12)]
    b = [("svc-b", "FATAL", BASE + i * 5000, f"b{i:02d}") for i in range(25)] + [("svc-b", "error", BASE, "bx")]
    c = [("svc-a", "ERROR", base + 200_000 + i, f"c{i}") for i in range(10)] + [("svc-a", "INFO", base, "i0")]
    rows = a + b + c
    frames = [pd.DataFrame(rows[i::3], columns=cols) for i in range(3)]
    frames.append(pd.DataFrame([("zz", "ERROR", BASE + 10_000 * MIN, "z")], columns=cols))
    _write_files(f"{root}/src", frames)
    stream = (spark.readStream.schema("service_name string, level string, timestamp long, log_id string")
              .option("maxFilesPerTrigger", "1").parquet(f"{root}/src"))
    alerts = live_error_bursts(stream, delay="1 hour", threshold=10)
    run_available(write_once(alerts, f"{root}/out", f"{root}/cp"))
    got = sorted(tuple(r) for r in read_folder_table(spark, f"{root}/out").collect())
    batch = spark.createDataFrame(rows, "service_name string, level string, timestamp long, log_id string")
    want = sorted(tuple(r) for r in error_bursts_of(batch, threshold=10).collect())
    assert got == want
    assert len(want) == 4


def _host_files(folder: str, batches: list[list[tuple]]) -> None:
    import pyarrow.parquet as pq

    os.makedirs(_local(folder), exist_ok=True)
    schema = pa.schema([("name", pa.string()), ("timestamp", pa.int64()),
                        ("fields", pa.map_(pa.string(), pa.string())), ("tags", pa.map_(pa.string(), pa.string()))])
    for i, rows in enumerate(batches):
        table = pa.table({"name": [r[0] for r in rows], "timestamp": [r[1] for r in rows],
                          "fields": [list(r[2].items()) for r in rows], "tags": [list(r[3].items()) for r in rows]},
                         schema=schema)
        path = f"{_local(folder)}/part-{i:05d}.parquet"
        pq.write_table(table, path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))


def test_live_outage_alerts_fire_on_event_time_like_batch(spark):
    from streamfold.plans.metrics import host_gauges_of, live_outage_alerts, outage_alerts_of

    root = scratch_dir(spark, "test-outage")
    # made-up machine readings: host h1 reports, goes silent 35 s, reports, then stops; h2 never stops long
    h1 = {"cluster_name": "c1", "host_ip": "10.0.0.1"}
    h2 = {"cluster_name": "c1", "host_ip": "10.0.0.2"}
    rows = [("cpu", BASE, {"usedPercent": "40"}, h1), ("mem", BASE, {"usedPercent": "n/a"}, h1),
            ("cpu", BASE + 1000, {"usedPercent": "NaN"}, h1), ("mem", BASE + 36_000, {"usedPercent": "70"}, h1),
            ("cpu", BASE + 37_000, {"usedPercent": "41"}, h1), ("disk", BASE + 50_000, {"usedPercent": "1"}, h1)]
    rows += [("load", BASE + i * 5000, {"load1": "1.5"}, h2) for i in range(20)]
    files = [rows[3:], rows[:3],
             # a far-future reading of another host, made up to move the watermark past every gap
             [("cpu", BASE + 100 * MIN, {"usedPercent": "1"}, {"cluster_name": "c9", "host_ip": "x"})]]
    _host_files(f"{root}/src", files)
    stream = (spark.readStream.schema("name string, timestamp long, fields map<string,string>, "
                                      "tags map<string,string>")
              .option("maxFilesPerTrigger", "1").parquet(f"{root}/src"))
    run_available(write_once(live_outage_alerts(stream, delay="0 seconds"), f"{root}/out", f"{root}/cp"))
    got = sorted(tuple(r) for r in read_folder_table(spark, f"{root}/out").collect())

    batch = spark.read.parquet(f"{root}/src")
    want_df = outage_alerts_of(host_gauges_of(batch), BASE + 100 * MIN)
    want = sorted(tuple(r) for r in want_df.filter(F.col("host_ip") != "x").collect())
    assert got == want
    kinds = [r[2] for r in got if r[1] == "10.0.0.1"]
    assert kinds.count("recovery") == 1 and kinds.count("outage") == 3 + 61


def test_rule_stream_changes_apply_as_they_arrive(spark):
    import datetime as dt

    from streamfold.plans.metrics import RULE_COLUMNS, live_rule_alerts

    root = scratch_dir(spark, "test-rules")
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rule_cols = RULE_COLUMNS
    # made-up rule versions: r1 starts at GT 50, is raised to GT 80 at +10 min, then disabled at +20 min
    v1 = ("r1", "cpu high", "cpu", "GT", 50.0, "WARN", True, 60, t0)
    v2 = ("r1", "cpu high", "cpu", "GT", 80.0, "WARN", True, 60, t0 + dt.timedelta(minutes=10))
    v3 = ("r1", "cpu high", "cpu", "GT", 80.0, "WARN", False, 60, t0 + dt.timedelta(minutes=20))
    r2 = ("r2", "mem low", "mem", "lt", 10.0, "INFO", True, None, t0)
    base = int(t0.timestamp() * 1000)
    readings = [(0, i, "cpu", 60.0 + i, "h1", base + i * 5 * MIN) for i in range(6)] + [(0, 99, "mem", 1.0, "h1", base)]
    mcols = ["kafka_partition", "kafka_offset", "metric_name", "value", "host", "timestamp"]
    rule_frames = [pd.DataFrame([v1, r2], columns=rule_cols), pd.DataFrame([v2, v3, v2], columns=rule_cols)]
    for f in rule_frames:
        f["window_size_seconds"] = f["window_size_seconds"].astype("Int32")
    _write_files(f"{root}/rules", rule_frames)
    _write_files(f"{root}/metrics", [pd.DataFrame(readings[:1], columns=mcols), pd.DataFrame(readings[1:], columns=mcols)])
    rules = spark.read.parquet(f"{root}/rules")
    rule_stream = spark.readStream.schema(rules.schema).option("maxFilesPerTrigger", "1").parquet(f"{root}/rules")
    metric_stream = (spark.readStream.schema(spark.read.parquet(f"{root}/metrics").schema)
                     .option("maxFilesPerTrigger", "1").parquet(f"{root}/metrics"))
    run_available(live_rule_alerts(metric_stream, rule_stream, f"{root}/versions", f"{root}/alerts", f"{root}/cp"))
    got = sorted((r["kafka_offset"], r["rule_id"], r["threshold"])
                 for r in spark.read.parquet(f"{root}/alerts").collect())
    # 60 fires against 50; 65 (+5 min) against 50; 70 and 75 are below 80; from +20 min r1 is disabled
    assert got == [(0, "r1", 50.0), (1, "r1", 50.0)]


def _page_frames(rows):
    cols = ["event_id", "page_url", "timestamp", "kafka_partition", "kafka_offset"]
    return pd.DataFrame(rows, columns=cols).astype({"kafka_partition": "int32", "kafka_offset": "int64"})


def test_live_dedup_and_running_counts_match_batch(spark):
    from streamfold.operators.dedup import dedup_ttl
    from streamfold.operators.scan import running_aggregate
    from streamfold.plans.pages import DEDUP_TTL_MS, live_dedup_page_events, live_running_page_views

    root = scratch_dir(spark, "test-ordered")
    hour = 60 * MIN
    # made-up page events: e1 redelivered inside and after 36 hours, out of arrival order; offsets 9 and 10
    rows = [("e1", "/a", BASE + 40 * hour, 0, 10), ("e1", "/a", BASE, 0, 9), ("e2", "/b", BASE + 5, 1, 100),
            ("e1", "/a", BASE + 10 * hour, 0, 11), ("e2", "/a", BASE + 5, 1, 99), ("e3", None, BASE + 7, 0, 12),
            ("e1", "/a", BASE + 77 * hour, 1, 5)]
    _write_files(f"{root}/src", [_page_frames(rows[:3]), _page_frames(rows[3:]),
                                 # a far-future event, made up to move the watermark past every row
                                 _page_frames([("zz", "/z", BASE + 1000 * hour, 9, 1)])])
    schema = "event_id string, page_url string, timestamp long, kafka_partition int, kafka_offset long"

    def stream():
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(f"{root}/src")

    run_available(write_once(live_dedup_page_events(stream(), "0 seconds"), f"{root}/dedup", f"{root}/cp1"))
    run_available(write_once(live_running_page_views(stream(), "0 seconds"), f"{root}/counts", f"{root}/cp2"))
    batch = spark.createDataFrame(rows, schema)
    kept = sorted(tuple(r) for r in read_folder_table(spark, f"{root}/dedup").filter("event_id <> 'zz'")
                  .select("event_id", "kafka_partition", "kafka_offset").collect())
    want = sorted(tuple(r) for r in dedup_ttl(batch, "event_id", "timestamp", ["kafka_partition", "kafka_offset"],
                                               DEDUP_TTL_MS).select("event_id", "kafka_partition", "kafka_offset").collect())
    assert kept == want == [("e1", 0, 9), ("e1", 0, 10), ("e1", 1, 5), ("e2", 1, 99), ("e3", 0, 12)]
    counts = sorted(tuple(r) for r in read_folder_table(spark, f"{root}/counts").filter("page_url <> '/z'").collect())
    want_counts = running_aggregate(batch.filter("page_url IS NOT NULL"), ["page_url"],
                                    ["timestamp", "kafka_partition", "kafka_offset"], F.lit(1).cast("bigint"), "pv")
    assert counts == sorted(tuple(r) for r in want_counts.select("kafka_partition", "kafka_offset", "page_url", "pv")
                            .collect())


def test_lookup_join_reports_timeouts_and_drops_misses(spark):
    import time as _time

    from streamfold.operators.joins import lookup_join

    # a made-up store: "slow" never answers in time, "gone" has no rules, "bad" raises
    def fetch(k):
        if k == "slow":
            _time.sleep(5)
        if k == "bad":
            raise ConnectionError("store unreachable")
        if k == "gone":
            return []
        return [{"metric": k, "rule_id": f"r-{k}"}]

    df = spark.createDataFrame([("cpu", 1), ("cpu", 2), ("slow", 3), ("gone", 4), ("bad", 5), (None, 6)],
                               "metric string, n int")
    start = _time.monotonic()
    got = sorted(tuple(r) for r in lookup_join(df, "metric", fetch, "metric string, rule_id string",
                                               concurrency=2, timeout_s=0.5)
                 .select("n", "rule_id", "lookup_error").collect())
    assert _time.monotonic() - start < 30
    assert got == [(1, "r-cpu", None), (2, "r-cpu", None), (3, None, "timeout"),
                   (5, None, "ConnectionError: store unreachable")]


def test_field_rules_reload_replaces_rules(spark):
    from streamfold.plans.metrics import live_field_alerts
    from streamfold.streaming.refresh import RefreshingTable

    root = scratch_dir(spark, "test-field-rules")
    tags = {"cluster_name": "c1", "host_ip": "10.0.0.1"}
    batches = [[("cpu", BASE + i, {"usedPercent": "95"}, tags)] for i in range(3)]
    _host_files(f"{root}/src", batches)
    versions = [[(1, "cpu", "usedPercent", "90")], [(2, "cpu", "usedPercent", " 99 ")], [(3, "mem", "usedPercent", "1")]]
    clock = [0.0]
    served = []

    def load():
        served.append(len(served))
        return spark.createDataFrame(versions[min(served[-1], 2)], "id int, name string, measurement string, "
                                                                   "thresholds string")

    def tick():
        clock[0] += 60.0
        return clock[0] - 60.0

    rules = RefreshingTable(load, every_s=60, clock=tick)
    stream = (spark.readStream.schema("name string, timestamp long, fields map<string,string>, tags map<string,string>")
              .option("maxFilesPerTrigger", "1").parquet(f"{root}/src"))
    run_available(live_field_alerts(stream, rules, f"{root}/out", f"{root}/cp"))
    got = sorted((r["batch_id"], r["rule_id"]) for r in spark.read.parquet(f"{root}/out").collect())
    # batch 0 meets rule 1 (95 > 90); batch 1 meets the reloaded rule 2 (95 < 99); rule 3 watches another metric
    assert got == [(0, 1)]
    assert rules.loads == 3


def test_routes_go_to_their_own_outputs_and_tables_rewrite_idempotently(spark):
    from streamfold.sources.files import read_routes, write_routes
    from streamfold.sources.tables import save_table

    root = scratch_dir(spark, "test-routes")
    df = spark.createDataFrame([(1, "clean"), (2, "reject"), (3, "clean"), (4, None)], "id int, route string")
    write_routes(df, "route", f"{root}/routes")
    folders = sorted(os.listdir(_local(f"{root}/routes")))
    assert [f for f in folders if f.startswith("route=")] == ["route=__HIVE_DEFAULT_PARTITION__", "route=clean",
                                                              "route=reject"]
    rejects = read_routes(spark, f"{root}/routes", df, "route", ["reject"])
    assert "PartitionFilters: [isnotnull(route" in rejects._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in rejects.collect()] == [(2, "reject")]
    assert sorted((r["id"], r["route"]) for r in read_routes(spark, f"{root}/routes", df, "route").collect()) == \
        [(1, "clean"), (2, "reject"), (3, "clean"), (4, None)]
    first = sorted(map(tuple, save_table(spark, df, f"{root}/table").collect()))
    again = sorted(map(tuple, save_table(spark, df, f"{root}/table").collect()))
    assert first == again == sorted(map(tuple, df.collect()))


def test_bulk_requests_end_before_the_size_limit(spark):
    """4,000 documents of 3 KB all reach a store that takes 5 MB; one over the limit alone is kept aside."""
    root = scratch_dir(spark, "bulk-bytes")
    docs = spark.range(4000).select(F.col("id").cast("string").alias("id"), F.repeat(F.lit("x"), 3000).alias("doc"))
    large = spark.range(1).select(F.lit("large").alias("id"), F.repeat(F.lit("y"), 6_000_000).alias("doc"))
    store = FolderStore(f"{root}/store", index_col=None, payload_col="doc", id_col="id")
    save_dead_letters(bulk_write(docs.unionByName(large).coalesce(1), store, "id", retries=0), f"{root}/dead")
    assert spark.read.text(f"{root}/store").filter("value like 'xxx%'").count() == 4000
    assert [r["id"] for r in spark.read.json(f"{root}/dead").collect()] == ["large"]


def test_numbers_as_text_are_decimal(spark):
    texts = ["90", " 9.5 ", "1e3", "90d", "0x1p3", "NaN", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", finite_number(F.col("t")).alias("n"))
    assert [r["n"] for r in rows.orderBy("i").collect()] == [90.0, 9.5, 1000.0, None, None, None, None, None]


def test_csv_keeps_odd_text(spark):
    rows = [(1, " a "), (2, ""), (3, None), (4, 'two\nlines, "quoted"'), (5, "\t")]
    path = scratch_dir(spark, "odd-csv")
    write_csv(spark.createDataFrame(rows, "id int, text string"), path)
    assert sorted(map(tuple, read_csv(spark, path, "id int, text string").collect())) == rows
