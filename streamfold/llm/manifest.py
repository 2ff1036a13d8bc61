"""A Merkle manifest of a dataset: one digest for all rows, and for each row the proof that it is part of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamfold.llm.work import saved

#: Nodes that share a parent, and tree levels that are built within one block of 16 ** 3 leaves.
FAN, LEVELS = 16, 3
#: Rows of a task are numbered below this bit by ``monotonically_increasing_id``.
ROW_BITS = 33

SIDES = "array<struct<left:string,right:string>>"


def field_digest(*fields: Column) -> Column:
    """SHA-256 of a row: each field as UTF-8 byte count, ``:`` and value, or ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _joined(hashes: Column) -> Column:
    return F.array_join(hashes, "")


def _ranked(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add ``rank``, a node's place within its ``tree``, and ``height``, the levels that the tree needs.

    The nodes are sorted across tasks, and only counts per task and tree meet in
    one place, so a tree may hold any share of all nodes.
    """
    placed = saved(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                   .withColumn("at", F.monotonically_increasing_id()).withColumn("task", F.shiftright("at", ROW_BITS)), "ranked")
    runs = placed.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("size"))
    whole = Window.partitionBy("tree")
    before = whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = saved(runs.select(F.col("tree").alias("of"), F.col("task").alias("by"), "first", F.sum("size").over(whole).alias("all"),
                             F.coalesce(F.sum("size").over(before), F.lit(0)).alias("earlier")), "runs")
    height = F.when(F.col("all") > 1, F.length(F.hex(F.col("all") - 1))).otherwise(0)  # one level per hexadecimal digit
    return (placed.join(runs, F.col("tree").eqNullSafe(F.col("of")) & (F.col("task") == F.col("by")))
            .select(*nodes.columns, (F.col("at") - F.col("first") + F.col("earlier")).alias("rank"), height.alias("height")))


def _blocks(nodes: DataFrame) -> DataFrame:
    """Build ``LEVELS`` levels above the nodes: one row per block of neighbours, with all below nested in it.

    The digits of a node's rank are grouped away from the last one on. All
    groupings lie within a block, so the nodes are shuffled once. Above the top
    of a tree a single node is handed on as it is.
    """
    digits = [f"digit{i}" for i in range(LEVELS)]
    level = nodes.select("tree", "height", F.shiftright("rank", 4 * LEVELS).alias("block"),
                         *[F.shiftright("rank", 4 * i).bitwiseAND(FAN - 1).alias(d) for i, d in enumerate(digits)],
                         "hash", F.col("item").alias("below")).repartition("tree", "block")
    for i, digit in enumerate(digits):
        level = (level.groupBy("tree", "height", "block", *digits[i + 1:])
                 .agg(F.sort_array(F.collect_list(F.struct(digit, "hash", "below"))).alias("below"))
                 .withColumn("hash", F.when(F.col("height") > i, F.sha2(_joined(F.col("below.hash")), 256))
                             .otherwise(F.col("below")[0]["hash"])))
    return level


def _with_sides(level: DataFrame, i: int) -> DataFrame:
    """One row per child of each row's nested level ``i``; its siblings go before the path so far."""
    hashes = F.col("below.hash")
    sides = F.struct(_joined(F.slice(hashes, F.lit(1), F.col("at"))).alias("left"),
                     _joined(F.slice(hashes, F.col("at") + 2, F.lit(FAN))).alias("right"))
    path = F.when(F.col("height") > i, F.concat(F.array(sides), F.col("path"))).otherwise(F.col("path"))
    return (level.select("*", F.posexplode("below").alias("at", "child"))
            .select("tree", "height", "subroot", "root", path.alias("path"), F.col("child.hash").alias("hash"),
                    F.col("child.below").alias("below"), (F.col("rank") * FAN + F.col("child")["digit" + str(i)]).alias("rank")))


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """Blocks over the nodes, blocks over these, and so on until each tree has one."""
    tiers = [saved(_blocks(nodes), "blocks")]
    while tiers[-1].filter("block > 0").limit(1).count():
        tiers.append(saved(_blocks(tiers[-1].select(
            "tree", F.col("block").alias("rank"), F.greatest(F.col("height") - LEVELS, F.lit(0)).alias("height"), "hash",
            F.lit(None).cast("int").alias("item"))), "blocks"))
    return tiers


def _descend(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """Hand paths down from the tops of the trees: each node as ``(tree, hash, item, subroot, root, path)``.

    ``above`` holds ``(tree, subroot, root, path)`` for each top. A block and its
    path meet in one grouping, which keeps null trees and joins nothing.
    """
    over = ("subroot", "root", "path")
    paths = above.withColumn("block", F.lit(0).cast("bigint"))
    for blocks in reversed(tiers):
        level = (blocks.drop("hash").unionByName(paths, allowMissingColumns=True).groupBy("tree", "block")
                 .agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("height", "below", *over)])
                 .withColumnRenamed("block", "rank"))
        for i in reversed(range(LEVELS)):
            level = _with_sides(level, i)
        paths = level.select("tree", F.col("rank").alias("block"), *over)
    return level.withColumnRenamed("below", "item")


def merkle_proofs(rows: DataFrame, group: str, order: str, leaf: str, keep: list[str]) -> DataFrame:
    """Hash all rows to one root and return for each row the way there.

    ``leaf`` names the column with a row's digest. The rows of each ``group``
    ascend by ``order``; while several nodes remain, every 16 neighbours become
    the SHA-256 of their joined digests, a last run of one as well. What remains is the group's
    subroot. Ordered by group, null first, the subroots become the root alike.

    Returns ``group``, ``order``, ``leaf`` and the columns in ``keep`` (of types
    that can be sorted), with ``subroot``, ``root`` and ``path``: per level, from
    the leaf up, the joined digests of the siblings to the left and to the right.

    Null values of ``order`` come first. Rows that share one are ordered by their
    digests, so repeated rows give the same tree whatever their order. An empty
    table gives no rows; other columns are not read.
    """
    item = F.struct(F.col(order), *[F.col(c) for c in keep])
    leaves = saved(rows.select(F.col(group).alias("tree"), F.col(leaf).alias("hash"), item.alias("item")), "leaves")
    tiers = _climb(_ranked(leaves.withColumn("key", F.col("item")[order]), ["key", "hash", "item"]).drop("key"))

    subroots = tiers[-1].select(F.lit(0).alias("tree"), "hash", F.struct(F.col("tree").alias("name")).alias("item"))
    groups = _climb(_ranked(subroots, ["item"]))
    root = groups[-1].select("tree", F.col("hash").alias("subroot"), F.col("hash").alias("root"), F.array().cast(SIDES).alias("path"))
    over = _descend(groups, root).select(F.col("item.name").alias("tree"), F.col("hash").alias("subroot"), "root", "path")

    return _descend(tiers, over).select(F.col("tree").alias(group), F.col("hash").alias(leaf), "item.*", "subroot", "root", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path."""
    return F.aggregate(path, leaf, lambda digest, side: F.sha2(F.concat(side["left"], digest, side["right"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a path, level by level and from left to right."""
    return F.sha2(_joined(F.transform(path, lambda side: F.concat(side["left"], side["right"]))), 256)


def verified_manifest(docs: DataFrame, received: str, fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"),
                      key: str = "doc_id", group: str = "source", text: str = "text") -> DataFrame:
    """Build the manifest of ``docs`` and hold against it the texts that came back, given in column ``received``.

    Returns per row ``key``, ``leaf``, ``subroot``, ``root``, ``proof_sha256``
    (digest of its siblings), ``folded_root`` (what the received row leads to)
    and ``verified``: whether that is the root. Null fields have a digest of
    their own, so a null text and an empty one differ.
    """
    own = field_digest(*[F.col(f) for f in fields])
    returned = field_digest(*[F.col(received if f == text else f) for f in fields])
    rows = docs.select(key, F.col(group).alias("__group"), own.alias("leaf"),
                       F.when(F.col(received).eqNullSafe(F.col(text)), None).otherwise(returned).alias("returned"))
    proofs = merkle_proofs(rows, "__group", key, "leaf", ["returned"])
    return (proofs.select(key, "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"),
                          folded(F.coalesce("returned", "leaf"), F.col("path")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
