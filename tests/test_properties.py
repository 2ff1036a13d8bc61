"""Ordered jobs against small Python models on generated inputs: error bursts, outage alerts and
sequence matches."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamfold.operators.sequences import match_followed_by, match_next
from streamfold.plans.logs import error_bursts_of
from streamfold.plans.metrics import outage_alerts_of

BASE = 1_772_409_600_000
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

errors_strategy = st.lists(st.tuples(st.sampled_from(["s1", "s2"]), st.integers(0, 300), st.booleans()),
                           min_size=1, max_size=60)


def _bursts_model(rows, span_s, threshold):
    out = []
    for svc in sorted({r[0] for r in rows}):
        errs = sorted((t, i) for i, (s, t, is_err) in enumerate(rows) if s == svc and is_err)
        start, count = None, 0
        for t, _ in errs:
            if start is None or t >= start + span_s:
                start, count = t, 1
            else:
                count += 1
            if count == threshold:
                out.append((svc, start, t))
    return sorted(out)


@SETTINGS
@given(errors_strategy)
def test_error_bursts_match_model(spark, rows):
    data = [(s, "ERROR" if e else "INFO", BASE + t * 1000, f"id{i:03d}") for i, (s, t, e) in enumerate(rows)]
    df = spark.createDataFrame(data, "service_name string, level string, timestamp long, log_id string")
    got = sorted((r["service_name"], (r["s"] - BASE) // 1000, (r["a"] - BASE) // 1000) for r in error_bursts_of(
        df, span_ms=20_000, threshold=3).select(
        "service_name", F.unix_millis("span_start").alias("s"), F.unix_millis("alert_time").alias("a")).collect())
    assert got == _bursts_model(rows, 20, 3)


def _outage_model(times_by_host, as_of, every, limit):
    out = []
    for host, times in times_by_host.items():
        times = sorted(set(times))
        for a, b in zip(times, times[1:] + [None]):
            end = as_of if b is None else b
            fired = [k for k in range(1, limit + 1) if a + k * every < end]
            out.extend((host, "outage", a + k * every, k) for k in fired)
            if b is not None and fired:
                out.append((host, "recovery", b, None))
    return sorted(out, key=lambda r: (r[0], r[1], r[2]))


@SETTINGS
@given(st.dictionaries(st.sampled_from(["10.0.0.1", "10.0.0.2"]), st.lists(st.integers(0, 120), min_size=1,
                                                                            max_size=12), min_size=1))
def test_outage_alerts_match_model(spark, times_by_host):
    rows = [("c1", host, BASE + t * 1000, 50.0, None) for host, ts in times_by_host.items() for t in ts]
    gauges = spark.createDataFrame(rows, "cluster_name string, host_ip string, timestamp long, "
                                         "cpu_used_percent double, mem_used_percent double")
    as_of = max(t for ts in times_by_host.values() for t in ts)
    got = outage_alerts_of(gauges, BASE + as_of * 1000, delay_ms=7_000, limit=4).select(
        "host_ip", "kind", ((F.unix_millis("alert_time") - BASE) / 1000).cast("long").alias("t"), "k").collect()
    got = sorted((r["host_ip"], r["kind"], r["t"], r["k"]) for r in got)
    model = [(h, kind, t // 1 if kind == "recovery" else t, k) for h, kind, t, k in
             _outage_model(times_by_host, as_of, 7, 4)]
    assert got == sorted(model, key=lambda r: (r[0], r[1], r[2], r[3] or 0))


def _sequence_model(rows, within):
    by_user = {}
    for i, (u, t, cat) in enumerate(rows):
        by_user.setdefault(u, []).append((t, i, cat))
    nexts, follows = [], []
    for u, evs in by_user.items():
        evs.sort()
        for j, (t, i, cat) in enumerate(evs):
            if cat == "cart" and j + 1 < len(evs) and evs[j + 1][2] == "checkout":
                nexts.append((i, evs[j + 1][1]))
            if cat == "product":
                later = [e for e in evs[j + 1:] if e[2] == "cart"]
                if later and later[0][0] - t < within:
                    follows.append((i, later[0][1]))
    return sorted(nexts), sorted(follows)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["u1", "u2"]), st.integers(0, 50),
                          st.sampled_from(["product", "cart", "checkout", None])), min_size=1, max_size=40))
def test_sequence_matches_match_model(spark, rows):
    df = spark.createDataFrame([(u, t, c, i) for i, (u, t, c) in enumerate(rows)],
                               "user_id string, timestamp long, page_category string, n long")
    order = ["timestamp", "n"]
    is_cat = {c: F.coalesce(F.col("page_category") == c, F.lit(False)) for c in ("product", "cart", "checkout")}
    chunk = F.floor(F.col("timestamp") / 7)
    nexts = match_next(df, ["user_id"], order, is_cat["cart"], is_cat["checkout"], ["n"], chunk=chunk)
    follows = match_followed_by(df, ["user_id"], order, "timestamp", is_cat["product"], is_cat["cart"], 10,
                                ["timestamp", "n"], chunk=chunk)
    got_next = sorted((r["n"], r["__next"]["n"]) for r in nexts.collect())
    got_follow = sorted((r["n"], r["__b"]["n"]) for r in follows.collect())
    assert (got_next, got_follow) == _sequence_model(rows, 10)


@SETTINGS
@given(errors_strategy)
def test_long_runs_resolved_by_doubling_match_model(spark, rows):
    data = [(s, "ERROR" if e else "INFO", BASE + t * 1000, f"id{i:03d}") for i, (s, t, e) in enumerate(rows)]
    df = spark.createDataFrame(data, "service_name string, level string, timestamp long, log_id string")
    got = sorted((r["service_name"], (r["s"] - BASE) // 1000, (r["a"] - BASE) // 1000) for r in error_bursts_of(
        df, span_ms=20_000, threshold=3, max_run=2).select(
        "service_name", F.unix_millis("span_start").alias("s"), F.unix_millis("alert_time").alias("a")).collect())
    assert got == _bursts_model(rows, 20, 3)
