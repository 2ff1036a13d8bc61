"""Deduplication: time-to-live, hashed keys, Bloom filter, monotonic time, change-only.

All are exact set computations over whole tables; none keeps a per-key list
unless the key's rows really span more than one time-to-live.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamfold.operators.scan import neighbor_row, running_aggregate


def dedup_ttl(df: DataFrame, id_col: str | Column, ts: str, tie: Sequence[str],
              ttl_ms: int) -> DataFrame:
    """Keep the first row per id and forget the id ``ttl_ms`` after it was kept.

    Rows of an id are taken in ``(ts, *tie)`` order. A row within ``ttl_ms`` of
    the last kept row is dropped and does not extend the memory; a later row is
    kept and starts a new one. ``tie`` must identify a row.

    Ids whose rows all fall within one time-to-live of their first row (nearly
    all of them) keep only that first row, found by a grouped ``min`` with
    partial aggregation, so a hot id costs one small partial row per task.
    Only ids spanning longer are folded over their sorted rows.
    """
    key = id_col if isinstance(id_col, Column) else F.col(id_col)
    d = df.withColumn("__id", key)
    order = F.struct(F.col(ts).alias("t"), *[F.col(c) for c in tie])
    stats = d.groupBy("__id").agg(F.min(order).alias("__first"), F.max(ts).alias("__last"))
    short = stats.filter(F.col("__last") < F.col("__first.t") + F.lit(ttl_ms))
    kept_short = short.select("__id", "__first.*")

    long_ids = stats.filter(F.col("__last") >= F.col("__first.t") + F.lit(ttl_ms)).select("__id")
    long_rows = d.join(long_ids, "__id", "left_semi").select("__id", order.alias("__r"))
    fold = F.expr(
        "aggregate(__rows, named_struct('last', CAST(NULL AS BIGINT), 'kept', filter(__rows, x -> false)), "
        f"(acc, x) -> CASE WHEN acc.last IS NULL OR x.t >= acc.last + {int(ttl_ms)} "
        "THEN named_struct('last', x.t, 'kept', concat(acc.kept, array(x))) ELSE acc END, "
        "acc -> acc.kept)")
    kept_long = (long_rows.groupBy("__id").agg(F.array_sort(F.collect_list("__r")).alias("__rows"))
                 .select("__id", F.explode(fold).alias("__k")).select("__id", "__k.*"))

    kept = kept_short.unionByName(kept_long).withColumnRenamed("t", ts)
    return d.join(kept, ["__id", ts, *tie], "left_semi").drop("__id")


def dedup_hashed(df: DataFrame, id_col: str, ts: str, tie: Sequence[str], ttl_ms: int) -> DataFrame:
    """``dedup_ttl`` keyed on a 64-bit hash of the id; a hash collision may drop a row."""
    return dedup_ttl(df, F.xxhash64(F.col(id_col)), ts, tie, ttl_ms)


#: 64-bit words of a block of the Bloom filter; an id sets one bit in each.
BLOOM_WORDS = 8


def bloom_blocks(n_items: int, fpp: float, margin: float = 1.3) -> int:
    """Blocks that a Bloom filter needs for ``n_items`` at ``fpp``; the ``margin`` allows for unevenly filled ones."""
    filled = fpp ** (1 / BLOOM_WORDS)
    return max(1, math.ceil(margin * max(n_items, 1) / (64 * -math.log(1 - filled))))


def dedup_bloom(df: DataFrame, id_col: str, arrival: Sequence[str], batch: Column,
                fpp: float = 0.001, expected_items: int | None = None) -> DataFrame:
    """Drop rows whose id was probably seen earlier, in arrival order.

    Rows are cut into arrival batches (``batch`` never decreases along
    ``arrival``). Inside a batch the first row per id is found exactly; across
    batches a Bloom filter answers "seen before". Each batch has a filter of its
    own, in blocks of 512 bits, and the filters of all earlier batches are merged by
    bitwise OR. Filters are built before they are shuffled, so they take some 20 bits
    per id. Repeats are always dropped; a first occurrence is wrongly dropped with
    probability of at most about ``fpp``.
    """
    order = F.struct(*[F.col(c) for c in arrival])
    firsts = (df.withColumn("__batch", batch)
              .groupBy("__batch", id_col).agg(F.min(order).alias("__first")))
    if expected_items is None:
        expected_items = firsts.select(F.approx_count_distinct(id_col)).first()[0]
    words = [f"__word{i}" for i in range(BLOOM_WORDS)]
    place = F.xxhash64(F.col(id_col), F.lit("bits"))
    bit = [F.call_function("shiftleft", F.lit(1).cast("bigint"), F.shiftright(place, 6 * i).bitwiseAND(63).cast("int")).alias(w)
           for i, w in enumerate(words)]
    block = F.pmod(F.xxhash64(F.col(id_col)), F.lit(bloom_blocks(expected_items, fpp))).alias("__block")
    marked = firsts.select("*", block, *bit)
    earlier = Window.partitionBy("__block").orderBy("__batch").rowsBetween(Window.unboundedPreceding, -1)
    seen = (marked.groupBy("__batch", "__block").agg(*[F.bit_or(w).alias(w) for w in words])
            .select("__batch", "__block", *[F.coalesce(F.bit_or(w).over(earlier), F.lit(0)).alias(f"{w}_seen") for w in words]))
    is_new = reduce(lambda a, b: a | b, [F.col(w).bitwiseAND(F.col(f"{w}_seen")) == 0 for w in words])
    return marked.join(seen, ["__batch", "__block"]).filter(is_new).select("__first.*", id_col)


def dedup_monotonic(df: DataFrame, keys: Sequence[str], ts: str, arrival: Sequence[str],
                    chunk: Column | None = None) -> DataFrame:
    """Keep a row only if its time is above every earlier row's time for its key."""
    d = running_aggregate(df, keys, [F.col(c) for c in arrival], F.col(ts), "__prev_max",
                          agg="max", chunk=chunk, include_current=False)
    return (d.filter(F.col("__prev_max").isNull() | (F.col(ts) > F.col("__prev_max")))
            .drop("__prev_max"))


def emit_on_change(df: DataFrame, keys: Sequence[str], value: str,
                   order: Sequence[str], chunk: Column | None = None) -> DataFrame:
    """Drop rows whose value equals (null-safe) the previous row's value for the key.

    With ``chunk`` (never decreasing along ``order``) the previous row is
    found per key and chunk, so a busy key spreads over tasks.
    """
    if chunk is None:
        w = Window.partitionBy(*keys).orderBy(*order)
        d = (df.withColumn("__n", F.row_number().over(w))
             .withColumn("__prev", F.lag(value).over(w)))
        keep = (F.col("__n") == 1) | ~F.col(value).eqNullSafe(F.col("__prev"))
        return d.filter(keep).drop("__n", "__prev")
    d = neighbor_row(df.withColumn("__row", F.lit(True)), keys, order, chunk, ["__row", value], "previous", "__p_")
    keep = F.col("__p___row").isNull() | ~F.col(value).eqNullSafe(F.col(f"__p_{value}"))
    return d.filter(keep).drop("__row", "__p___row", f"__p_{value}")
