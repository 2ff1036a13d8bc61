"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from streamfold.llm.components import connected_components
from streamfold.llm.work import first_of_each, saved

#: Shingles whose bits are counted at a time; bounds memory for very long texts.
BLOCK = 1 << 16


def fingerprint(text: str | None, words: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of a text over its shingles of ``words`` words, as an unsigned number.

    A-Z are lower-cased and words are separated by ASCII white space. A text
    with fewer words is one shingle; one without words has fingerprint 0.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    words = min(words, len(found))
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1)
    starts = np.concatenate(([0], ends[:-1]))[: len(found) - words + 1]
    ends = ends[words - 1:] - 1
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(starts), BLOCK):
        spans = zip(starts[at:at + BLOCK].tolist(), ends[at:at + BLOCK].tolist())
        hashes = np.array([digest(joined[i:j], seed) for i, j in spans], np.uint64)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * ones > len(starts)).tolist())


def with_fingerprint(docs: DataFrame, text: str = "text", words: int = 3, out: str = "fingerprint_bits") -> DataFrame:
    """Add the SimHash of ``text`` as a signed 64-bit number."""
    @F.pandas_udf(LongType())
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(np.array([fingerprint(t, words) for t in batch], np.uint64).view(np.int64))

    return docs.withColumn(out, of(F.col(text)))


def fingerprint_links(prints: DataFrame, column: str, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints at ``max_bits`` or fewer differing bits.

    Every fingerprint emits each variant within half that distance (rounded
    up). Two close fingerprints meet in a variant between them, so a shuffle on
    variants brings them together; a variant is shared by no more fingerprints
    than the ball has members. Instead of all pairs, each fingerprint is linked
    to the smallest one that it meets, when their distance holds.
    """
    radius = (max_bits + 1) // 2
    ball = [sum(1 << i for i in bits) for r in range(radius + 1) for bits in combinations(range(64), r)]
    signed = F.array(*[F.lit(m - (1 << 64) if m >= 1 << 63 else m).cast("bigint") for m in ball])
    met = (prints.select(F.col(column).alias("a")).distinct()
           .select("a", F.explode(signed).alias("mask"))
           .select("a", F.col("a").bitwiseXOR(F.col("mask")).alias("variant")))
    if 2 * radius > max_bits:  # fingerprints that meet may be one bit too far apart, so the smallest does not do
        other = met.select(F.col("a").alias("b"), "variant")
        links = met.join(other, "variant").filter("a > b")
    else:
        links = met.withColumn("b", F.min("a").over(Window.partitionBy("variant"))).filter("a <> b")
    return links.filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).select("a", "b").distinct()


def _components(docs: DataFrame, key: str, text: str, words: int, max_bits: int) -> DataFrame:
    """Each row's ``(id, print, fingerprint_bits, root)``: ``root`` is its group's smallest fingerprint."""
    prints = saved(with_fingerprint(docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("print"),
                                                F.col(text).alias("text")), words=words).drop("text"), "fingerprints")
    roots = connected_components(fingerprint_links(prints, "fingerprint_bits", max_bits))
    return (prints.join(roots.withColumnRenamed("node", "fingerprint_bits"), "fingerprint_bits", "left")
            .withColumn("root", F.coalesce("root", "fingerprint_bits")))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """Groups of near-duplicate documents: one row per row of ``docs``.

    Returns ``key``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest key that can be reached over links between
    fingerprints at ``max_bits`` or fewer differing bits. Copies share one
    fingerprint and are linked once, as a class.

    A null or empty text has fingerprint zero, which links like any other.
    Repeated rows each return a row. A null key never becomes a component's
    name unless its group has no other. An empty table gives no rows; other
    columns of ``docs`` are not read.
    """
    rows = _components(docs, key, text, words, max_bits)
    names = rows.groupBy("root").agg(F.min("id").alias("component_id"))
    return (rows.join(names, "root")
            .select(F.col("id").alias(key), F.lpad(F.lower(F.hex("fingerprint_bits")), 16, "0").alias("fingerprint"),
                    "component_id"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3,
                         max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each group that ``near_duplicates`` finds: the one with the smallest key.

    Of rows that share that key, one stays. All columns pass through.
    """
    rows = _components(docs, key, text, words, max_bits)
    order = F.struct(F.col("id").isNull(), "id", "print")
    kept = rows.groupBy("root").agg(F.min(order).alias("kept")).select(F.col("kept.id").alias("__id"), F.col("kept.print").alias("__print"))
    own = F.xxhash64(docs[text])
    return first_of_each(docs.join(kept, docs[key].eqNullSafe(kept["__id"]) & (own == kept["__print"])),
                         ["__id", "__print"]).drop("__id", "__print")
