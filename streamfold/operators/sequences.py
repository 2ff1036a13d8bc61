"""Event-sequence matching per key over ordered rows.

Rows of a key are ordered by ``order`` (a time column first, then tie
breakers). Matching follows the usual strategies for pattern queries: strict
contiguity (next row), relaxed contiguity (first later match) and
non-deterministic relaxed contiguity (every later match). Every qualifying row
may start a match, and ``within`` bounds ``last.ts - first.ts < within``.

Nearest-later lookups use a window in descending order with a running
``last(..., ignorenulls)``, which is one pass; pairs within a time bound use an
equi-join on (key, time bucket) instead of pairing every row of a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _row(cols: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def with_next_row(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  carry: Sequence[str], out: str = "__next", chunk: Column | None = None) -> DataFrame:
    """Add the next row of the key (strict contiguity) as a struct of ``carry``.

    With ``chunk`` (a column that never decreases along ``order``, such as
    the hour), the lookup runs per key and chunk, and a chunk's last row takes
    the first row of the next non-empty chunk, so a busy key spreads over tasks.
    """
    if chunk is None:
        w = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumn(out, F.lead(_row(carry)).over(w))
    keys = list(keys)
    d = df.withColumn("__chunk", chunk)
    w_local = Window.partitionBy(*keys, "__chunk").orderBy(*order)
    d = d.withColumn("__near", F.lead(_row(carry)).over(w_local))
    edges = d.groupBy(*keys, "__chunk").agg(F.min_by(_row(carry), _row(order)).alias("__edge"))
    return _with_carry(d, edges, keys, F.lead, out, df.columns)


def _with_carry(d: DataFrame, edges: DataFrame, keys: list[str], step, out: str, columns) -> DataFrame:
    renamed = {k: f"__key{i}" for i, k in enumerate(keys)}
    w_chunks = Window.partitionBy(*keys).orderBy("__chunk")
    carry = edges.select(*[F.col(k).alias(renamed[k]) for k in keys], F.col("__chunk").alias("__carry_chunk"),
                         step("__edge").over(w_chunks).alias("__carry"))
    cond = [d[k].eqNullSafe(carry[renamed[k]]) for k in keys]
    cond.append(d["__chunk"] == carry["__carry_chunk"])
    joined = d.join(carry, on=cond, how="left")
    return joined.select(*columns, F.coalesce(F.col("__near"), F.col("__carry")).alias(out))


def with_first_later(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                     cond: Column, carry: Sequence[str], out: str = "__later",
                     chunk: Column | None = None) -> DataFrame:
    """Add the first later row of the key (in ``order``) that meets ``cond``.

    With ``chunk``, the lookup runs per key and chunk; a row with no match
    later in its chunk takes the first matching row of the nearest later
    chunk that has one.
    """
    if chunk is None:
        w = (Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
             .rowsBetween(Window.unboundedPreceding, -1))
        return df.withColumn(out, F.last(F.when(cond, _row(carry)), ignorenulls=True).over(w))
    keys = list(keys)
    d = df.withColumn("__chunk", chunk).withColumn("__hit", F.when(cond, _row(carry)))
    w_local = (Window.partitionBy(*keys, "__chunk").orderBy(*[F.col(c).desc() for c in order])
               .rowsBetween(Window.unboundedPreceding, -1))
    d = d.withColumn("__near", F.last("__hit", ignorenulls=True).over(w_local))
    edges = d.groupBy(*keys, "__chunk").agg(
        F.min_by(F.col("__hit"), F.when(F.col("__hit").isNotNull(), _row(order))).alias("__edge"))
    renamed = {k: f"__key{i}" for i, k in enumerate(keys)}
    w_later = Window.partitionBy(*keys).orderBy(F.col("__chunk").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = edges.select(*[F.col(k).alias(renamed[k]) for k in keys], F.col("__chunk").alias("__carry_chunk"),
                         F.last("__edge", ignorenulls=True).over(w_later).alias("__carry"))
    on = [d[k].eqNullSafe(carry[renamed[k]]) for k in keys]
    on.append(d["__chunk"] == carry["__carry_chunk"])
    joined = d.join(carry, on=on, how="left")
    return joined.select(*df.columns, F.coalesce(F.col("__near"), F.col("__carry")).alias(out))


def match_next(df: DataFrame, keys: Sequence[str], order: Sequence[str], first: Column,
               second: Column, carry: Sequence[str], chunk: Column | None = None) -> DataFrame:
    """Rows meeting ``first`` whose very next row meets ``second``.

    ``second`` is evaluated on every row first; the result has ``__next``
    holding the next row's ``carry`` columns.
    """
    d = df.withColumn("__is_second", second)
    d = with_next_row(d, keys, order, [*carry, "__is_second"], chunk=chunk)
    return d.filter(first & F.coalesce(F.col("__next.__is_second"), F.lit(False))).drop("__is_second")


def match_followed_by(df: DataFrame, keys: Sequence[str], order: Sequence[str], ts: str,
                      a: Column, b: Column, within_ms: int, carry: Sequence[str],
                      chunk: Column | None = None) -> DataFrame:
    """Each row meeting ``a`` with the first later row meeting ``b`` within the bound."""
    d = with_first_later(df, keys, order, b, carry, "__b", chunk=chunk)
    return d.filter(a & F.col("__b").isNotNull()
                    & (F.col(f"__b.{ts}") - F.col(ts) < F.lit(within_ms)))


def match_followed_by_any(df: DataFrame, keys: Sequence[str], order: Sequence[str], ts: str,
                          a: Column, b: Column, within_ms: int,
                          carry: Sequence[str]) -> DataFrame:
    """Every pair (A, B): A meets ``a``, B meets ``b``, B after A and within the bound.

    A is joined to B rows of its own and the next time bucket of width
    ``within_ms``, so only pairs that can match are formed. The result has
    struct columns ``a`` and ``b``.
    """
    cols = list(dict.fromkeys([*keys, *order, *carry]))
    bucket = F.floor(F.col(ts) / F.lit(within_ms))
    lefts = (df.filter(a).select(*[F.col(k) for k in keys], _row(cols).alias("a"),
                                 F.explode(F.array(bucket, bucket + 1)).alias("__bucket")))
    rights = df.filter(b).select(*[F.col(k) for k in keys], _row(cols).alias("b"),
                                 bucket.alias("__bucket"))
    pairs = lefts.join(rights, [*keys, "__bucket"])
    after = F.struct(*[F.col(f"b.{c}") for c in order]) > F.struct(*[F.col(f"a.{c}") for c in order])
    return pairs.filter(after & (F.col(f"b.{ts}") - F.col(f"a.{ts}") < F.lit(within_ms))).drop("__bucket")


def with_following_within(df: DataFrame, keys: Sequence[str], ts: str, tie: Sequence[str],
                          within_ms: int, carry: Sequence[str], out: str) -> DataFrame:
    """Add ``out``: this row and every later row of the key with ``ts`` before ``ts + within``.

    The array is sorted by ``(ts, *tie)``. Rows are gathered per key and
    time bucket of width ``within_ms`` (one sorted list per bucket), and each
    row takes the lists of its own and the next bucket, which hold every row
    it can reach; so a key with many rows spreads over its buckets, and an
    array is bounded by the rows the key has inside two buckets.
    """
    keys = list(keys)
    extra = [c for c in carry if c not in (ts, *tie)]
    entry = F.struct(F.col(ts), *[F.col(c) for c in tie], *[F.col(c) for c in extra])
    d = df.withColumn("__bucket", F.floor(F.col(ts) / F.lit(within_ms)))
    lists = d.groupBy(*keys, "__bucket").agg(F.array_sort(F.collect_list(entry)).alias("__list"))
    renamed = {k: f"__key{i}" for i, k in enumerate(keys)}

    def side(suffix: str) -> DataFrame:
        return lists.select(*[F.col(k).alias(f"{renamed[k]}{suffix}") for k in keys],
                            F.col("__bucket").alias(f"__b{suffix}"), F.col("__list").alias(f"__l{suffix}"))

    same, nxt = side("0"), side("1")
    on_same = [d[k].eqNullSafe(same[f"{renamed[k]}0"]) for k in keys] + [d["__bucket"] == same["__b0"]]
    joined = d.join(same, on_same, "left")
    on_next = [joined[k].eqNullSafe(nxt[f"{renamed[k]}1"]) for k in keys] + [joined["__bucket"] + 1 == nxt["__b1"]]
    joined = joined.join(nxt, on_next, "left")
    empty = F.array_sort(F.filter(F.col("__l0"), lambda x: F.lit(False)))
    span = F.concat(F.coalesce(F.col("__l0"), empty), F.coalesce(F.col("__l1"), empty))
    me = F.struct(F.col(ts), *[F.col(c) for c in tie])
    later = F.filter(span, lambda x: (F.struct(*[x[c] for c in (ts, *tie)]) >= me)
                     & (x[ts] < F.col(ts) + F.lit(within_ms)))
    return joined.select(*df.columns, later.alias(out))


def match_timeouts(df: DataFrame, keys: Sequence[str], order: Sequence[str], ts: str,
                   start: Column, end: Column, within_ms: int, chunk: Column | None = None) -> DataFrame:
    """Rows meeting ``start`` with no later ``end`` row within the bound."""
    d = with_first_later(df, keys, order, end, [ts], "__end", chunk=chunk)
    done = F.col("__end").isNotNull() & (F.col(f"__end.{ts}") - F.col(ts) < F.lit(within_ms))
    return d.filter(start & ~done).drop("__end")
