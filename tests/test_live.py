"""When live jobs publish: on small streams made up for the test, one file per batch."""

from __future__ import annotations

import pandas as pd
import pytest

from streamfold.plans import live
from streamfold.session import scratch_dir
from streamfold.sources.tables import SCHEMAS
from streamfold.streaming import folds
from streamfold.streaming.folds import read_fold
from streamfold.streaming.runner import run_available
from tests.test_streaming import BASE, MIN, _write_files


def _run(spark, table: str, batches: list[list[tuple]], columns: list[str], job) -> str:
    root = scratch_dir(spark, "test-live")
    frames = [pd.DataFrame(rows, columns=columns) for rows in batches]
    _write_files(f"{root}/in", [f.astype({"kafka_partition": "int32"}) if "kafka_partition" in f else f for f in frames])
    stream = spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", "1").parquet(f"{root}/in")
    run_available(job(stream, f"{root}/out", f"{root}/checkpoint"))
    return f"{root}/out"


PLACE = ["kafka_partition", "kafka_offset", "timestamp"]


def _at(partition: int, offset: int, minute: float) -> tuple:
    return partition, offset, BASE + int(minute * MIN)


def test_a_window_is_published_when_it_ends_and_again_for_late_rows(spark):
    batches = [[_at(0, 0, 0.1), _at(1, 0, 0.2)],
               [_at(0, 1, 5)],                  # partition 1 is silent, so the first minute is still open
               [_at(1, 1, 5), _at(0, 2, 0.5)],  # it ends, with a late row
               [_at(1, 2, 0.5)],                # late again
               [_at(0, 3, 30), _at(1, 3, 30)],
               [_at(0, 4, 0.5)]]                # more than ten minutes late
    path = _run(spark, "page_access", batches, PLACE, lambda s, *to: live.late_updates(s, 2, *to))
    seen = {(r["batch_id"], r["first_views"], r["late_views"]) for r in read_fold(spark, path, "published").collect()
            if r["window_start"] == BASE}
    assert seen == {(2, 2, 1), (3, 2, 2)}
    assert {r["window_start"] for r in read_fold(spark, path, "open", last=True).collect()} == {BASE + 30 * MIN}
    assert {tuple(r)[2:] for r in live.read_late_updates(spark, path).collect()} == {(2, 2, 4), (2, 0, 2)}


def test_early_counts_never_fall_and_late_rows_are_told_apart(spark):
    batches = [[_at(0, 0, 10), _at(0, 1, 20)], [_at(0, 2, 30)], [_at(0, 3, 70), _at(0, 4, 40)]]
    path = _run(spark, "page_access", batches, PLACE, lambda s, *to: live.early_counts(s, 1, *to))
    emitted = read_fold(spark, path, "published").filter(f"window_start = {BASE}").orderBy("batch_id").collect()
    assert [r["first_views"] for r in emitted] == [2, 3]
    assert {tuple(r)[2:] for r in live.read_early_finals(spark, path).collect()} == {(3, 1), (1, 0)}


def test_a_lagging_host_keeps_its_rows(spark):
    rows = lambda host, *readings: [(host, "cpu", value, *_at(int(host), offset, minute)) for offset, minute, value in readings]
    batches = [rows("0", (0, 0.1, 1.0), (1, 50, 5.0)) + rows("1", (0, 0.2, 2.0)), rows("1", (1, 0.3, 4.0), (2, 0.3, 9.0), (3, 0.4, None))]
    path = _run(spark, "server_metrics", batches, ["host", "metric_name", "value", *PLACE], live.metric_means)
    got = {(r["host"], r["avg_value"], r["readings"]) for r in live.read_metric_means(spark, path).collect()}
    assert got == {("0", 1.0, 1), ("0", 5.0, 1), ("1", 3.0, 3)}


PAYMENT = ["transaction_id", "user_id", "amount", "city", "timestamp"]


def test_a_late_payment_corrects_later_scores(spark):
    pay = lambda name, minute, amount: (name, "u", amount, "x", BASE + int(minute * MIN))
    batches = [[pay("a", 0, 10.0), pay("c", 20, 1000.0), pay("d", 20.5, 3000.0)], [pay("b", 10, 90000.0)]]
    one = _run(spark, "txn_events", batches[:1], PAYMENT, live.risk_events)
    assert {r["transaction_id"] for r in live.read_risk_events(spark, one).collect()} == {"d"}
    both = _run(spark, "txn_events", batches, PAYMENT, live.risk_events)
    assert live.read_risk_events(spark, both).collect() == []


def test_started_patterns_are_reported_when_their_time_is_over(spark):
    pay = lambda name, minute, amount: (name, "u", amount, "x", BASE + int(minute * MIN))
    batches = [[pay("a", 0, 1.0), pay("b", 1, 1.0), pay("c", 2, 1.0)], [pay("z", 7, 100.0)], [pay("L", 3, 9000.0)]]
    reported = []
    for n in (1, 2, 3):
        path = _run(spark, "txn_events", batches[:n], PAYMENT, live.fraud_matches)
        reported.append({(r["start_transaction_id"], r["kind"]) for r in live.read_fraud_matches(spark, path).collect()})
    timed_out = {(name, "SUSPICIOUS") for name in "abc"}
    assert reported == [set(), timed_out, timed_out - {("a", "SUSPICIOUS")} | {("a", "FRAUD")}]
    assert {r["start_transaction_id"] for r in live.read_fraud_matches(spark, path, "SUSPICIOUS").collect()} == {"b", "c"}


def test_updates_retract_before_they_add(spark):
    batches = [[(*_at(0, 0, 0), "u"), (*_at(0, 1, 0), None)], [(*_at(0, 2, 0), "u")]]
    path = _run(spark, "page_access", batches, [*PLACE, "user_id"], live.user_changelog)
    rows = [tuple(r)[1:] for r in spark.read.parquet(path).coalesce(1).collect()]
    assert sorted(rows, key=lambda r: r[0]) == [(0, "+I", "u", 1), (2, "-U", "u", 1), (2, "+U", "u", 2)]


def test_changelog_keeps_few_states_for_many_users(spark):
    """Each user has a view in the first batch and two in the second; made up for the test."""
    root = scratch_dir(spark, "test-changelog")
    users = [f"u{i}" for i in range(40)]
    batches = [[(*_at(0, start + i, 0), user) for i, user in enumerate(views)] for start, views in ((0, users), (40, users * 2))]
    _write_files(f"{root}/in", [pd.DataFrame(b, columns=[*PLACE, "user_id"]).astype({"kafka_partition": "int32"}) for b in batches])
    stream = spark.readStream.schema(SCHEMAS["page_access"]).option("maxFilesPerTrigger", "1").parquet(f"{root}/in")
    query = run_available(live.user_changelog(stream, f"{root}/out", f"{root}/checkpoint"))
    few = run_available(live.user_changelog(stream, f"{root}/few", f"{root}/few-checkpoint", groups=4))
    assert few.lastProgress["stateOperators"][0]["numRowsTotal"] <= 4 < query.lastProgress["stateOperators"][0]["numRowsTotal"]
    want = {(i, "+I", u, 1) for i, u in enumerate(users)} | {(40 * n + i, change, u, n + (change == "+U"))
                                                             for n in (1, 2) for i, u in enumerate(users) for change in ("-U", "+U")}
    for path in (f"{root}/out", f"{root}/few"):
        rows = [tuple(r)[1:] for r in spark.read.parquet(path).collect()]
        assert len(rows) == len(want) and set(rows) == want


def test_a_late_view_joins_two_idle_spans(spark):
    view = lambda user, minute, offset: (user, *_at(0, offset, minute))
    batches = [[view("a", 0, 0), view("a", 10, 1), view("b", 0, 2), view(None, 40, 3)],  # b is idle; a waits, as 40 is not past 10 + 30
               [view("a", 60, 4)],                                                       # a was idle and is back
               [view("a", 35, 5), view(None, 500, 6)]]                                   # late: a was never away for long
    path = _run(spark, "page_access", batches, ["user_id", *PLACE], live.idle_notices)
    fired = {(r["batch_id"], r["user_id"], (r["last_view"] - BASE) // MIN, r["views"]) for r in read_fold(spark, path, "published").collect()}
    assert fired == {(0, "b", 0, 1), (1, "a", 10, 2), (2, "a", 60, 4)}
    assert {(r["user_id"], r["views"]) for r in live.read_idle_notices(spark, path).collect()} == {("a", 4), ("b", 1)}


@pytest.mark.parametrize(("job", "columns"), [(lambda s: live.late_updates(s, 1, "out", "checkpoint"), PLACE),
                                              (lambda s: live.early_counts(s, 1, "out", "checkpoint"), PLACE),
                                              (lambda s: live.idle_notices(s, "out", "checkpoint"), ["user_id", "timestamp"])])
def test_a_batch_holds_only_the_columns_that_count(spark, monkeypatch, job, columns):
    held = []
    monkeypatch.setattr(folds, "fold_batches", lambda stream, *rest: held.append(stream.columns))
    job(spark.createDataFrame([], SCHEMAS["page_access"]))
    assert held == [columns]
