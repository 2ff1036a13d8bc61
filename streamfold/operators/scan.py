"""Running aggregates over ordered rows, split so no task holds a whole key.

A running max or sum per key in some order is a prefix scan. Computing it with
one window partitioned by the key puts every row of a key in one task, which
fails when a key (a source partition, a hot URL) holds a large share of the
data. Here the order is cut into chunks (for example offset ranges or hours):

1. a window partitioned by (key, chunk) gives the scan inside each chunk;
2. a grouped aggregate gives one total per (key, chunk);
3. a window over those few totals per key gives the value carried in from
   all earlier chunks;
4. a join on (key, chunk) adds the carried value to the local scan.

Every step is a built-in, shuffles on (key, chunk), and the carried-in table
has one row per chunk, so the work spreads over chunks however skewed the keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGGS = {"sum": F.sum, "max": F.max, "min": F.min}


def running_aggregate(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                      value: Column, out: str, agg: str = "sum",
                      chunk: Column | None = None, include_current: bool = True) -> DataFrame:
    """Add column ``out``: the running ``agg`` of ``value`` per ``keys`` in ``order``.

    ``chunk`` must be a column that never decreases along ``order`` within a key
    (e.g. ``kafka_offset div 1000000`` or the hour of an event time). With
    ``include_current=False`` the current row is left out (earlier rows only).
    A running sum treats nulls as 0; a running max or min ignores them.
    """
    fn = _AGGS[agg]
    keys = list(keys)
    end = Window.currentRow if include_current else -1
    if chunk is None:
        w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
        result = fn(value).over(w)
        if agg == "sum":
            result = F.coalesce(result, F.lit(0))
        return df.withColumn(out, result)

    d = df.withColumn("__chunk", chunk).withColumn("__value", value)
    w_local = (Window.partitionBy(*keys, "__chunk").orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, end))
    d = d.withColumn("__local", fn("__value").over(w_local))

    totals = d.groupBy(*keys, "__chunk").agg(fn("__value").alias("__total"))
    w_prior = Window.partitionBy(*keys).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    renamed = {k: f"__key{i}" for i, k in enumerate(keys)}
    prior = totals.select(
        *[F.col(k).alias(renamed[k]) for k in keys],
        F.col("__chunk").alias("__prior_chunk"),
        fn("__total").over(w_prior).alias("__prior"))

    cond = [d[k].eqNullSafe(prior[renamed[k]]) for k in keys]
    cond.append(d["__chunk"] == prior["__prior_chunk"])
    joined = d.join(prior, on=cond, how="left")
    if agg == "sum":
        combined = F.coalesce(F.col("__local"), F.lit(0)) + F.coalesce(F.col("__prior"), F.lit(0))
    elif agg == "max":
        combined = F.greatest(F.col("__local"), F.col("__prior"))
    else:
        combined = F.least(F.col("__local"), F.col("__prior"))
    return (joined.withColumn(out, combined)
            .drop("__chunk", "__value", "__local", "__prior", "__prior_chunk", *renamed.values()))


def neighbor_row(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column,
                 cols: Sequence[str], direction: str = "previous", prefix: str = "prev_") -> DataFrame:
    """Add the ``cols`` of the previous (or next) row per key in ``order``, as ``prefix + col``.

    The same cut into chunks as ``running_aggregate``: ``lag``/``lead``
    inside each (key, chunk), and for a chunk's first (or last) row the
    nearest row of the neighbouring non-empty chunk, taken from a table with
    one row per chunk. ``order`` is ascending column names that identify a
    row within its key; ``chunk`` never decreases along ``order``.
    """
    keys = list(keys)
    rec = F.struct(*[F.col(c).alias(c) for c in cols])
    order_key = F.struct(*[F.col(c) for c in order])
    d = df.withColumn("__chunk", chunk)
    w_local = Window.partitionBy(*keys, "__chunk").orderBy(*order)
    if direction == "previous":
        d = d.withColumn("__near", F.lag(rec).over(w_local))
        edge = F.max_by(rec, order_key)
        step = F.lag
    else:
        d = d.withColumn("__near", F.lead(rec).over(w_local))
        edge = F.min_by(rec, order_key)
        step = F.lead
    edges = d.groupBy(*keys, "__chunk").agg(edge.alias("__edge"))
    renamed = {k: f"__key{i}" for i, k in enumerate(keys)}
    w_chunks = Window.partitionBy(*keys).orderBy("__chunk")
    carry = edges.select(*[F.col(k).alias(renamed[k]) for k in keys], F.col("__chunk").alias("__carry_chunk"),
                         step("__edge").over(w_chunks).alias("__carry"))
    cond = [d[k].eqNullSafe(carry[renamed[k]]) for k in keys]
    cond.append(d["__chunk"] == carry["__carry_chunk"])
    joined = d.join(carry, on=cond, how="left")
    near = F.coalesce(F.col("__near"), F.col("__carry"))
    return joined.select(*df.columns, *[near[c].alias(prefix + c) for c in cols])


def first_in_group(df: DataFrame, group: Sequence[str], order: Sequence[str], out: str) -> DataFrame:
    """Flag ``out`` on the first row of each group in ``order`` (ascending names that identify a row).

    A grouped ``min`` with partial aggregation finds each group's first row,
    and a join marks it, so a hot group does not gather in one task.
    """
    group = list(group)
    order_key = F.struct(*[F.col(c) for c in order])
    renamed = {k: f"__group{i}" for i, k in enumerate(group)}
    firsts = df.groupBy(*group).agg(F.min(order_key).alias("__first"))
    firsts = firsts.select(*[F.col(k).alias(renamed[k]) for k in group], "__first")
    cond = [df[k].eqNullSafe(firsts[renamed[k]]) for k in group]
    joined = df.join(firsts, on=cond, how="left")
    return joined.select(*df.columns, (order_key == F.col("__first")).alias(out))


def running_last(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column,
                 cols: Sequence[str], prefix: str = "last_") -> DataFrame:
    """Add, per key in ``order``, the latest non-null value of each of ``cols`` up to this row.

    Chunked like ``running_aggregate``: the latest value inside the key's
    chunk, else the latest non-null value of the earlier chunks, taken from a
    table with one row per chunk.
    """
    keys = list(keys)
    order_key = F.struct(*[F.col(c) for c in order])
    d = df.withColumn("__chunk", chunk)
    w_local = (Window.partitionBy(*keys, "__chunk").orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    for c in cols:
        d = d.withColumn(f"__local_{c}", F.last(c, ignorenulls=True).over(w_local))
    edges = d.groupBy(*keys, "__chunk").agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order_key)).alias(f"__edge_{c}") for c in cols])
    renamed = {k: f"__key{i}" for i, k in enumerate(keys)}
    w_prior = Window.partitionBy(*keys).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = edges.select(*[F.col(k).alias(renamed[k]) for k in keys], F.col("__chunk").alias("__carry_chunk"),
                         *[F.last(f"__edge_{c}", ignorenulls=True).over(w_prior).alias(f"__carry_{c}")
                           for c in cols])
    on = [d[k].eqNullSafe(carry[renamed[k]]) for k in keys]
    on.append(d["__chunk"] == carry["__carry_chunk"])
    joined = d.join(carry, on=on, how="left")
    return joined.select(*df.columns, *[F.coalesce(F.col(f"__local_{c}"), F.col(f"__carry_{c}")).alias(prefix + c)
                                        for c in cols])


def running_totals_and_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column,
                                sums: dict[str, Column], previous: Sequence[str],
                                prefix: str = "prev_") -> DataFrame:
    """One chunked pass adding running sums (this row included) and the previous row's columns.

    ``sums`` maps output names to value columns (nulls count as 0);
    ``previous`` names columns copied from the key's previous row as
    ``prefix + col`` (null for the first row). Inside each (key, chunk) a
    window gives the local values; a table of one row per chunk carries the
    totals and the last row of all earlier chunks, joined back once.
    """
    keys = list(keys)
    order_key = F.struct(*[F.col(c) for c in order])
    rec = F.struct(*[F.col(c).alias(c) for c in previous])
    d = df.withColumn("__chunk", chunk)
    for name, value in sums.items():
        d = d.withColumn(f"__v_{name}", F.coalesce(value, F.lit(0)))
    w_local = Window.partitionBy(*keys, "__chunk").orderBy(*order)
    w_run = w_local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.select("*", *[F.sum(f"__v_{n}").over(w_run).alias(f"__l_{n}") for n in sums],
                 F.lag(rec).over(w_local).alias("__near"))
    edges = d.groupBy(*keys, "__chunk").agg(*[F.sum(f"__v_{n}").alias(f"__t_{n}") for n in sums],
                                            F.max_by(rec, order_key).alias("__edge"))
    renamed = {k: f"__key{i}" for i, k in enumerate(keys)}
    w_prior = Window.partitionBy(*keys).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    w_prev = Window.partitionBy(*keys).orderBy("__chunk")
    carry = edges.select(*[F.col(k).alias(renamed[k]) for k in keys], F.col("__chunk").alias("__carry_chunk"),
                         *[F.sum(f"__t_{n}").over(w_prior).alias(f"__p_{n}") for n in sums],
                         F.lag("__edge").over(w_prev).alias("__carry"))
    on = [d[k].eqNullSafe(carry[renamed[k]]) for k in keys]
    on.append(d["__chunk"] == carry["__carry_chunk"])
    joined = d.join(carry, on=on, how="left")
    near = F.coalesce(F.col("__near"), F.col("__carry"))
    return joined.select(*df.columns,
                         *[(F.col(f"__l_{n}") + F.coalesce(F.col(f"__p_{n}"), F.lit(0))).alias(n) for n in sums],
                         *[near[c].alias(prefix + c) for c in previous])
