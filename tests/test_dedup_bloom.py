"""Bloom-filter deduplication: no repeat gets through, and few first occurrences are lost."""

from __future__ import annotations

from pyspark.sql import functions as F

from streamfold.operators.dedup import dedup_bloom


def test_repeats_never_pass_and_first_rows_nearly_always_do(spark):
    repeated = F.when(F.col("id") % 3 == 2, F.col("id") - 7919).otherwise(F.col("id"))
    rows = spark.range(180_000).select(F.col("id").alias("at"), repeated.cast("string").alias("event"))
    kept = dedup_bloom(rows, "event", ["at"], F.floor(F.col("at") / 9000)).select("at", "event").collect()
    first = {r["event"]: r["n"] for r in rows.groupBy("event").agg(F.min("at").alias("n")).collect()}
    assert all(first[r["event"]] == r["at"] for r in kept)
    assert len({r["event"] for r in kept}) == len(kept)
    assert 0 <= len(first) - len(kept) <= 0.001 * len(first)
