"""Mixing sources to target weights by pivotal (dependent) rounding of copy counts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamfold.llm.work import saved

#: Documents that one group rounds at the first level, and remainders that later levels take together.
GROUP, FAN_IN = 2000, 64


def source_targets(totals: DataFrame, weights: Sequence[float], budget: float, most: float) -> DataFrame:
    """Add ``target`` to a table with one row ``(source, source_size)`` per source.

    ``weights`` repeat over the sources in code-point order, null last. The
    sources share ``budget`` times the sum of all sizes by weight; a target
    stops at ``most`` times its source's size and what is over goes to the
    others by weight. With the sources sorted by ``most * size / weight``, those
    before a certain place are full, and running sums find that place without
    repeated sharing. The table has a row per source, not per document.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    cyc = F.array(*[F.lit(float(w)) for w in weights])
    ranked = totals.withColumn("weight", F.get(cyc, ((F.row_number().over(order) - 1) % len(weights)).cast("int")))
    cap = most * F.col("source_size")
    by_level = Window.orderBy("level", "weight", F.col("source").isNull(), F.col("source").cast("binary"))
    every = Window.partitionBy()
    shared = (ranked.withColumn("level", cap / F.col("weight"))
              .withColumn("full", F.coalesce(F.sum(cap).over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
              .withColumn("open", F.sum("weight").over(by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
              .withColumn("rate", (budget * F.sum("source_size").over(every) - F.col("full")) / F.col("open"))
              .withColumn("rate", F.max(F.when(F.col("rate") <= F.col("level"), F.col("rate"))).over(every)))
    return shared.select("source", "source_size",
                         F.least(cap, F.coalesce(F.col("rate") * F.col("weight"), cap)).alias("target"))


def round_group(rows: pd.DataFrame) -> pd.DataFrame:
    """Round fractional copies of one group's documents, moving mass between two at a time.

    What one document gains in words the other loses, so the group's words stay
    as they are, and chances are set so that each document keeps its expected
    copies. At the end at most one row keeps a fraction; with the longest first,
    that is a short one.
    """
    rows = rows.sort_values(["size", "draw", "doc"], ascending=[False, True, True], kind="stable")
    part, size, draw = rows["part"].to_numpy(float).copy(), rows["size"].to_numpy(float), rows["draw"].to_numpy(float)
    held = -1
    for i in np.flatnonzero((part > 0) & (part < 1)).tolist():
        if held < 0:
            held = i
            continue
        a, b = part[held] * size[held], part[i] * size[i]
        up, down = min(size[held] - a, b), min(a, size[i] - b)
        if draw[i] * (up + down) < down:
            a, b = a + up, b - up
        else:
            a, b = a - down, b + down
        for at, mass in ((held, a), (i, b)):
            x = mass / size[at]
            part[at] = 0.0 if x < 1e-9 else 1.0 if x > 1 - 1e-9 else x
        held = next((at for at in (held, i) if 0 < part[at] < 1), -1)
    return rows.assign(part=part)


def mix_sources(docs: DataFrame, weights: Sequence[float], budget: float = 1.5, most: float = 2.0, key: str = "doc_id",
                source: str = "source", size: str = "size", seed: int = 17) -> DataFrame:
    """How often each document enters a mix whose sources meet target sizes.

    ``docs`` holds ``key``, ``source`` and ``size``. A source's target over its
    size is the number of copies that each of its documents should have; the
    whole part is given, and the fractions are rounded together, in groups
    within a source. Each group leaves at most one fraction, and levels of
    groups combine these until one is left per source, which a draw settles.
    A source therefore misses its target by less than one document.

    Returns one row per row of ``docs``: ``key``, ``size``, ``source_size``,
    ``target``, ``copies`` and ``taken`` (copies times size). Draws follow from
    the key and ``seed``, so reruns agree. A null source is a source of its
    own, a null size counts as 0, and documents of size 0 are taken 0 times.
    Repeated rows are documents of their own. An empty table gives no rows.
    """
    sized = docs.select(F.col(key).alias("doc"), F.col(source).alias("source"),
                        F.coalesce(F.col(size).cast("bigint"), F.lit(0)).alias("size"))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    largest = totals.agg(F.max("rows")).first()[0] or 0
    levels = 0
    while GROUP * FAN_IN ** levels < largest:
        levels += 1
    targets = source_targets(totals.drop("rows"), weights, budget, most).withColumnRenamed("source", "name")
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    share = F.when(F.col("size") > 0, F.when(F.abs(share - F.round(share)) < 1e-9, F.round(share)).otherwise(share)).otherwise(0.0)
    todo = (sized.join(targets, F.col("source").eqNullSafe(F.col("name"))).drop("name")
            .withColumn("whole", F.floor(share).cast("double")).withColumn("part", share - F.floor(share))
            .withColumn("spread", F.xxhash64("doc", F.lit(seed))).withColumn("draw", F.lit(0.0)))
    done = []
    for level in range(levels, -1, -1):
        drawn = todo.withColumn("draw", (F.xxhash64("spread", F.lit(level)).bitwiseAND((1 << 53) - 1)) / float(1 << 53))
        groups = drawn.groupBy("source", F.pmod("spread", F.lit(FAN_IN ** level)))
        rounded = saved(groups.applyInPandas(round_group, drawn.schema), "rounded")
        open_part = (F.col("part") > 0) & (F.col("part") < 1)
        done.append(rounded.filter(~open_part))
        todo = rounded.filter(open_part)
    last = F.xxhash64("spread", F.lit(-1)).bitwiseAND((1 << 53) - 1) / float(1 << 53)
    done.append(todo.withColumn("part", F.when(last < F.col("part"), 1.0).otherwise(0.0)))
    mixed = done[0]
    for more in done[1:]:
        mixed = mixed.unionByName(more)
    copies = (F.col("whole") + F.col("part")).cast("bigint")
    return mixed.select(F.col("doc").alias(key), "size", "source_size", "target", copies.alias("copies"),
                        (copies * F.col("size")).alias("taken"))
