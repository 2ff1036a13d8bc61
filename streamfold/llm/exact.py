"""Exact duplicates found by comparing lists of content-defined chunks."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamfold.llm.work import SPACES, saved

#: A cut falls where the lowest bits of the rolling hash are zero: every 2048 bytes on average.
CUT_MASK = np.uint32((1 << 11) - 1)
#: Bytes that a cut depends on, and the longest chunk.
REACH, LONGEST = 32, 1 << 16

_GEAR = np.random.default_rng(7).integers(0, 1 << 32, 256, np.uint32)


def cut_points(data: np.ndarray) -> list[int]:
    """Ends of the chunks of one text: where the last 32 bytes hash to a cut, at its end, and every 64 KB."""
    cuts = [0]
    for at in range(0, len(data), 1 << 22):
        part = data[max(0, at - REACH + 1):at + (1 << 22)]
        rolled = _GEAR[part]
        for shift in (1, 2, 4, 8, 16):
            rolled[shift:] += rolled[:-shift] << np.uint32(shift)
        ends = np.flatnonzero((rolled & CUT_MASK) == 0) + (at - min(at, REACH - 1)) + 1
        cuts += [e for e in ends.tolist() if e > max(at, REACH - 1)]
    cuts.append(len(data))
    return [x for a, b in zip(cuts, cuts[1:]) if b > a for x in (*range(a + LONGEST, b, LONGEST), b)]


def _recipes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text) to (id, text_sha256, digests): the SHA-256 of each chunk, in order."""
    for batch in batches:
        whole, parts = [], []
        for text in batch.column(1).cast(pa.binary()):
            data = text.as_py() or b""
            cuts = cut_points(np.frombuffer(data, np.uint8))
            parts.append([hashlib.sha256(data[a:b]).digest() for a, b in zip([0, *cuts], cuts)])
            whole.append(hashlib.sha256(data).hexdigest())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(whole, pa.string()),
                                          pa.array(parts, pa.list_(pa.binary()))], ["id", "text_sha256", "digests"])


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of documents with equal text: one row per row of ``docs``.

    Texts are equal when they are identical after each run of ASCII white space
    becomes one space. Each text is cut where its content says so, and leaves
    its task only as a list of chunks. Chunks go by a short hash; the chunk
    table checks each hash against the SHA-256 of the contents behind it and
    tells apart those that clash. Equal ordered lists of these identifiers are
    equal texts.

    Returns ``key``, ``keep_id`` (smallest key of the group), ``group_size``,
    ``kept`` and ``text_sha256`` (of the normalised text in UTF-8). A null text
    counts as empty. Repeated rows count as copies; those that repeat the kept
    key can't be told from it and are marked kept as well. A null key stays
    only in a group without other keys. An empty table gives no rows.
    """
    plain = docs.select(F.col(key).alias("id"),
                        F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ").alias("text"))
    recipes = saved(plain.mapInArrow(_recipes, f"id {plain.schema['id'].dataType.simpleString()}, text_sha256 string, "
                                               "digests array<binary>")
                    .withColumn("row", F.monotonically_increasing_id()), "recipes")
    chunks = (recipes.select("row", F.posexplode("digests").alias("place", "digest"))
              .withColumn("hash", F.xxhash64("digest")))
    table = (chunks.groupBy("hash", "digest").agg(F.lit(1).alias("one"))
             .groupBy("hash").agg(F.sort_array(F.collect_list("digest")).alias("known")))
    lists = (chunks.join(table, "hash")
             .select("row", "place", "hash", F.array_position("known", F.col("digest")).cast("int").alias("nth"))
             .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("place", "hash", "nth"))).alias("chunks"))
             .select("row", F.transform("chunks", lambda c: F.struct(c["hash"], c["nth"])).alias("chunks")))
    listed = (recipes.drop("digests").join(lists, "row", "left")
              .withColumn("chunks", F.coalesce("chunks", F.array().cast("array<struct<hash:bigint,nth:int>>"))))
    listed = saved(listed, "chunk-lists")
    groups = listed.groupBy("chunks").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return (listed.join(groups, "chunks")
            .select(F.col("id").alias(key), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))
