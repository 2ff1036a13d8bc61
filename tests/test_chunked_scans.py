"""Chunked per-key scans give the same answers as one window per key, including across chunk edges."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from streamfold.operators.dedup import emit_on_change
from streamfold.operators.scan import (first_in_group, neighbor_row, running_aggregate, running_last,
                                      running_totals_and_previous)
from streamfold.operators.sequences import with_first_later, with_next_row
from streamfold.operators.windows import count_window, event_time, ordered_sessions, sessions


def _rows(seed: int, n: int = 300):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = rng.choice(["a", "a", "a", "b", "c", None])
        rows.append((key, rng.randint(0, 60), i, rng.choice([None, 1.0, 2.5, -3.0, 7.0]), rng.choice(["x", "y", None])))
    return rows


SCHEMA = "k string, ts long, id long, v double, city string"
ORDER = ["ts", "id"]


def _frame(spark, seed):
    return spark.createDataFrame(_rows(seed), SCHEMA)


def _collect(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_neighbor_rows_match_lag_and_lead(spark):
    df = _frame(spark, 1)
    chunk = F.floor(F.col("ts") / 7)
    for direction, fn in (("previous", F.lag), ("next", F.lead)):
        got = neighbor_row(df, ["k"], ORDER, chunk, ["ts", "v"], direction, "n_")
        w = Window.partitionBy("k").orderBy(*ORDER)
        want = df.withColumn("n_ts", fn("ts").over(w)).withColumn("n_v", fn("v").over(w))
        assert _collect(got, ["id", "n_ts", "n_v"]) == _collect(want, ["id", "n_ts", "n_v"])


def test_running_sums_match_one_window(spark):
    df = _frame(spark, 2)
    got = running_aggregate(df, ["k"], ORDER, F.col("v"), "s", "sum", chunk=F.floor(F.col("ts") / 5))
    want = running_aggregate(df, ["k"], ORDER, F.col("v"), "s", "sum")
    assert _collect(got, ["id", "s"]) == _collect(want, ["id", "s"])


def test_first_in_group_marks_first_rows(spark):
    df = _frame(spark, 3)
    got = first_in_group(df, ["k", "city"], ORDER, "first")
    w = Window.partitionBy("k", "city").orderBy(*ORDER)
    want = df.withColumn("first", F.row_number().over(w) == 1)
    assert _collect(got, ["id", "first"]) == _collect(want, ["id", "first"])


def test_next_and_first_later_match_unchunked(spark):
    df = _frame(spark, 4)
    chunk = F.floor(F.col("ts") / 4)
    got = with_next_row(df, ["k"], ORDER, ["id", "v"], "nx", chunk=chunk)
    want = with_next_row(df, ["k"], ORDER, ["id", "v"], "nx")
    assert _collect(got, ["id", "nx"]) == _collect(want, ["id", "nx"])
    cond = F.coalesce(F.col("v") > 2, F.lit(False))
    got = with_first_later(df, ["k"], ORDER, cond, ["id", "ts"], "fl", chunk=chunk)
    want = with_first_later(df, ["k"], ORDER, cond, ["id", "ts"], "fl")
    assert _collect(got, ["id", "fl"]) == _collect(want, ["id", "fl"])


def test_running_last_matches_window_last(spark):
    df = _frame(spark, 5)
    got = running_last(df, ["k"], ORDER, F.floor(F.col("ts") / 6), ["v", "city"], "l_")
    w = Window.partitionBy("k").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = (df.withColumn("l_v", F.last("v", ignorenulls=True).over(w))
            .withColumn("l_city", F.last("city", ignorenulls=True).over(w)))
    assert _collect(got, ["id", "l_v", "l_city"]) == _collect(want, ["id", "l_v", "l_city"])


def test_emit_on_change_chunked_matches_unchunked(spark):
    df = _frame(spark, 6)
    got = emit_on_change(df, ["k"], "v", ORDER, chunk=F.floor(F.col("ts") / 5))
    want = emit_on_change(df, ["k"], "v", ORDER)
    assert _collect(got, ["id"]) == _collect(want, ["id"])


def test_fused_totals_and_previous_match_windows(spark):
    df = _frame(spark, 7)
    got = running_totals_and_previous(df, ["k"], ORDER, F.floor(F.col("ts") / 4),
                                      {"n": F.lit(1).cast("bigint"), "s": F.col("v")}, ["ts", "v"], "p_")
    w = Window.partitionBy("k").orderBy(*ORDER)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = (df.withColumn("n", F.count(F.lit(1)).over(run))
            .withColumn("s", F.coalesce(F.sum("v").over(run), F.lit(0.0)))
            .withColumn("p_ts", F.lag("ts").over(w)).withColumn("p_v", F.lag("v").over(w)))
    assert _collect(got, ["id", "n", "s", "p_ts", "p_v"]) == _collect(want, ["id", "n", "s", "p_ts", "p_v"])


def test_following_within_matches_brute_force(spark):
    from streamfold.operators.sequences import with_following_within

    rows = _rows(8)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["id"]: [(x["ts"], x["id"], x["v"]) for x in r["f"]]
           for r in with_following_within(df, ["k"], "ts", ["id"], 7, ["v"], "f").collect()}
    for k, ts, i, v, _ in rows:
        want = sorted((t2, i2, v2) for k2, t2, i2, v2, _ in rows
                      if k2 == k and (t2, i2) >= (ts, i) and t2 < ts + 7)
        assert got[i] == want


def test_ordered_sessions_match_session_windows(spark):
    df = _frame(spark, 9).filter("ts % 7 < 4")
    df = df.unionByName(df.limit(40)).withColumn("t", event_time("ts"))
    aggs = [F.count(F.lit(1)).alias("n"), F.count_distinct("city").alias("cities")]
    for gap in (1, 3, 4):
        got = ordered_sessions(df, ["k"], "ts", gap, aggs, chunk_ms=5)
        want = sessions(df, ["k"], "t", f"{gap} milliseconds", aggs)
        cols = ["n", "cities", "session_start", "session_end"]
        assert _collect(got, cols) == _collect(want, cols)


def test_count_windows_match_one_window_per_key(spark):
    df = _frame(spark, 10).filter("v is not null")
    w = Window.partitionBy("k").orderBy(*ORDER)
    for size, slide in ((4, 3), (2, 5), (6, 2), (1, 1)):
        got = count_window(df, ["k"], ORDER, "v", size, slide, chunk=F.floor(F.col("ts") / 5))
        want = (df.withColumn("row_number", F.row_number().over(w).cast("bigint"))
                .withColumn("amount_sum", F.sum("v").over(w.rowsBetween(1 - size, 0))).filter(F.col("row_number") % slide == 0))
        assert _collect(got, ["row_number", "amount_sum"]) == _collect(want, ["row_number", "amount_sum"])
