"""Scores of texts under a context-tree weighting model, beside a word-count baseline."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamfold.llm.work import saved

#: Bytes of text worked on at a time, and entries of a count table that a task holds before it passes them on.
BLOCK, HELD = 1 << 20, 1 << 21
#: Most grams in the table that executors receive, and most words.
COMMON, FREQUENT = 1 << 21, 1 << 17
#: Ends a text as a token; no word holds white space.
END_TOKEN = b"\n"


def _lower(data: np.ndarray) -> np.ndarray:
    return data + np.uint8(32) * ((data >= 65) & (data <= 90)).astype(np.uint8)


def text_grams(texts: list[bytes], depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each byte of each text, and an end, with the ``depth`` bytes before it, packed into one number.

    Yields (grams, text numbers) block by block. A text starts after zero bytes and ends with one.
    """
    parts, owners, size = [], [], 0
    for number, text in enumerate(texts):
        for at in range(0, len(text) + 1, BLOCK):
            before = text[max(0, at - depth):at].rjust(depth, b"\0")
            piece = before + text[at:at + BLOCK] + (b"\0" if at + BLOCK > len(text) else b"")
            parts.append(piece)
            owners.append(number)
            size += len(piece)
            if size >= BLOCK:
                yield _pack(parts, owners, depth)
                parts, owners, size = [], [], 0
    if parts:
        yield _pack(parts, owners, depth)


def _pack(parts: list[bytes], owners: list[int], depth: int) -> tuple[np.ndarray, np.ndarray]:
    data = _lower(np.frombuffer(b"".join(parts), np.uint8))
    grams = np.zeros(len(data) - depth, np.int64)
    for i in range(depth + 1):
        grams = (grams << 8) | data[i:len(data) - depth + i]
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    ends = np.cumsum(lengths)
    inside = np.ones(len(data), bool)  # by the place of a gram's first byte: the last ones of a part run into the next
    for i in range(1, depth + 1):
        inside[ends - i] = False
    return grams[inside[:len(grams)]], np.repeat(owners, lengths - depth)


def _merged(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, where = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
    return keys, np.bincount(where, np.concatenate([n for _, n in held]), len(keys)).astype(np.int64)


def gram_counts(docs: DataFrame, text: str, held_out: str, depth: int) -> DataFrame:
    """Every gram of all texts with its count in the texts to learn from, which may be 0."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            texts = [t or b"" for t in batch.column(0).cast(pa.binary()).to_pylist()]
            learn = np.array([not h for h in batch.column(1).to_pylist()], bool)
            for grams, owners in text_grams(texts, depth):
                held.append(_merged([(grams, learn[owners].astype(np.int64))]))
                if sum(len(k) for k, _ in held[1:]) >= HELD // 2:
                    held = [_merged(held)]
                if len(held[0][0]) >= HELD:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in held[0]], ["gram", "n"])
                    held = held[1:]
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in _merged(held)], ["gram", "n"])

    return (docs.select(text, held_out).mapInArrow(count, "gram bigint, n bigint")
            .groupBy("gram").agg(F.sum("n").alias("n")))


def _log_gamma(x: Column) -> Column:
    """Stirling's series, shifted by 4 so that it holds for small numbers as well."""
    y = x + 4
    return ((y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y * y * y)
            - F.log(x * (x + 1) * (x + 2) * (x + 3)))


def _bits(grams: DataFrame) -> DataFrame:
    """A row for each of the eight binary decisions of a gram's last byte.

    ``node`` holds the context and, in its lowest byte, a 1 followed by the bits decided so far.
    """
    byte, step = F.col("gram").bitwiseAND(255), F.col("step")
    prefix = F.expr("shiftleft(1L, step) | shiftright(gram & 255L, 8 - step)")
    bit = F.expr("shiftright(gram & 255L, 7 - step) & 1L")
    return (grams.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(7))))
            .withColumn("node", F.col("gram").bitwiseAND(~255).bitwiseOR(prefix)).withColumn("bit", bit).drop("step"))


def weighted_tree(grams: DataFrame, depth: int) -> DataFrame:
    """Log10 probability of each gram's last byte after its context, ``(gram, n, log_p)``.

    A byte is eight binary decisions; each has a tree of contexts of 0 to
    ``depth`` bytes. From the deepest nodes up, a node's weighted probability
    is the mean of its own Krichevsky-Trofimov estimate and the product of its
    children's. From the root down, these weights mix the estimates of all
    depths on a context's path. Nodes never seen in training count as empty.
    """
    level = (_bits(grams).groupBy("node").agg(F.sum(F.col("n") * (1 - F.col("bit"))).alias("zeros"),
                                              F.sum(F.col("n") * F.col("bit")).alias("ones"))
             .withColumn("below", F.lit(None).cast("double")))
    levels = []
    for d in range(depth, -1, -1):
        own = (_log_gamma(F.col("zeros") + 0.5) + _log_gamma(F.col("ones") + 0.5)
               - _log_gamma(F.col("zeros") + F.col("ones") + 1.0) - math.log(math.pi))
        own = F.when(F.col("zeros") + F.col("ones") == 0, 0.0).otherwise(own)
        both = F.greatest("own", "below") + F.log1p(F.exp(-F.abs(F.col("own") - F.col("below")))) - math.log(2)
        level = saved(level.withColumn("own", own).withColumn("weighted", F.col("own") if d == depth else both)
                      .select("node", "zeros", "ones", "weighted",
                              ((F.col("ones") + 0.5) / (F.col("zeros") + F.col("ones") + 1)).alias("estimate"),
                              (F.lit(1.0) if d == depth else F.exp(F.col("own") - F.col("weighted")) / 2).alias("share")),
                      f"contexts-{d}")
        levels.append(level)
        level = (level.groupBy(F.col("node").bitwiseAND((1 << 8 * d) - 1 if d else 255).alias("node"))
                 .agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("weighted").alias("below")))
    root = levels.pop()
    mixed = root.select("node", (F.col("share") * F.col("estimate")).alias("p"), (1 - F.col("share")).alias("rest"))
    for d in range(1, depth + 1):
        parent = mixed.select(F.col("node").alias("parent"), F.col("p").alias("above"), F.col("rest").alias("left"))
        mixed = (levels.pop().withColumn("parent", F.col("node").bitwiseAND((1 << 8 * d) - 1)).join(parent.hint("merge"), "parent")
                 .select("node", (F.col("above") + F.col("left") * F.col("share") * F.col("estimate")).alias("p"),
                         (F.col("left") * (1 - F.col("share"))).alias("rest")))
    chance = F.when(F.col("bit") == 1, F.col("p")).otherwise(1 - F.col("p"))
    return _bits(grams).join(mixed.hint("merge"), "node").groupBy("gram", "n").agg(F.sum(F.log10(chance)).alias("log_p"))


class GramTable:
    """Values by gram for many lookups at once: each gram lies at its hashed slot or soon after it."""

    def __init__(self, grams: np.ndarray, values: np.ndarray) -> None:
        self.bits = max(4, (2 * len(grams)).bit_length())
        at, left = self._slots(grams), np.arange(len(grams))
        holder = np.full(1 << self.bits, -1, np.int64)
        while len(left):
            free = left[holder[at[left]] < 0]
            holder[at[free]] = free
            left = left[holder[at[left]] != left]
            at[left] = (at[left] + 1) & ((1 << self.bits) - 1)
        self.grams = np.where(holder < 0, -1, grams[holder] if len(grams) else -1)
        self.values = np.where(holder < 0, 0.0, values[holder] if len(grams) else 0.0)

    def _slots(self, grams: np.ndarray) -> np.ndarray:
        mixed = grams.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, grams: np.ndarray) -> np.ndarray:
        """The value of each gram; 0 for those that the table lacks."""
        at = self._slots(grams)
        there = self.grams[at]
        left = np.flatnonzero((there != grams) & (there >= 0))
        while len(left):
            at[left] = (at[left] + 1) & ((1 << self.bits) - 1)
            there = self.grams[at[left]]
            left = left[(there != grams[left]) & (there >= 0)]
        return self.values[at]


def _tree_scores(docs: DataFrame, table: DataFrame, depth: int, common: int) -> DataFrame:
    """Sum of the gram scores of each text as ``(id, print, score)``, one row per distinct document.

    At most ``common`` grams, the most frequent ones, go to the executors as a
    table. The others are counted within each text and joined with their scores.
    """
    level = F.floor(F.log2(F.col("n") + 1) * 8)
    cut, held = math.inf, 0
    for row in sorted(table.groupBy(level.alias("level")).count().collect(), reverse=True):  # eight levels per doubling
        held += row["count"]
        if held > common:
            break
        cut = row["level"]
    part = table.filter(level >= cut).select("gram", "log_p").toArrow()
    model = docs.sparkSession.sparkContext.broadcast(GramTable(part["gram"].to_numpy(), part["log_p"].to_numpy()))
    names = ["id", "print", "gram", "n", "part"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.zeros(batch.num_rows)
            texts = [t or b"" for t in batch.column(2).cast(pa.binary()).to_pylist()]
            for grams, owners in text_grams(texts, depth):
                values = model.value(grams)
                sums += np.bincount(owners, values, batch.num_rows)
                grams, owners = grams[values == 0], owners[values == 0]
                order = np.lexsort((grams, owners))
                grams, owners = grams[order], owners[order]
                first = np.flatnonzero(np.r_[True, (np.diff(grams) != 0) | (np.diff(owners) != 0)][:len(grams)])
                own, times = pa.array(owners[first]), np.diff(np.r_[first, len(grams)])
                yield pa.RecordBatch.from_arrays([batch.column(0).take(own), batch.column(1).take(own), pa.array(grams[first]),
                                                  pa.array(times, pa.int64()), pa.array(np.zeros(len(first)))], names)
            # a text's sum comes with a negative number for a gram, a different one each, so that such rows spread in the join
            nothing = pa.array(-1 - np.abs(batch.column(1).to_numpy() >> 1))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), nothing, pa.array(np.zeros(batch.num_rows, np.int64)),
                                              pa.array(sums)], names)

    kind = docs.schema["id"].dataType.simpleString()
    counted = docs.select("id", "print", "text").mapInArrow(score, f"id {kind}, print bigint, gram bigint, n bigint, part double")
    others = table.filter(level < cut).select("gram", "log_p")
    total = F.sum(F.col("part") + F.coalesce(F.col("n") * F.col("log_p"), F.lit(0.0)))
    scores = saved(counted.join(others.hint("merge"), "gram", "left").groupBy("id", "print")
                   .agg((total / F.count_if(F.col("gram") < 0)).alias("score")), "tree-scores")
    model.destroy()
    return scores


def word_counts(docs: DataFrame) -> DataFrame:
    """How often the texts to learn from hold each word, ends of texts included, as ``(word, n)``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                held.update((text or b"").lower().split())
                held[END_TOKEN] += 1
                if len(held) >= HELD // 4:
                    yield _counted(held)
                    held = Counter()
        if held:
            yield _counted(held)

    return (docs.filter("not held_out").select("text").mapInArrow(count, "word binary, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _counted(held: Counter[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(held), pa.binary()), pa.array(list(held.values()), pa.int64())],
                                      ["word", "n"])


def _word_scores(docs: DataFrame) -> DataFrame:
    """The baseline for each row of ``docs``: ``(id, print, held_out, n_tokens, n_known, train_tokens, base_score)``.

    The most frequent words go to the executors as a table of bounded size; the others are joined by word.
    """
    counts = saved(word_counts(docs), "word-counts")
    tokens, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    common = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    table = dict(zip(common["word"].to_pylist(), common["n"].to_pylist()))
    shared, under = docs.sparkSession.sparkContext.broadcast(table), tokens + 0.5 * (kinds + 1)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        logs = {word: math.log10((n + 0.5) / under) for word, n in shared.value.items()}
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END_TOKEN]
                known = [logs[w] for w in words if w in logs]
                rows.append((len(words), len(known), math.fsum(known), [w for w in words if w not in logs]))
            yield batch.drop(columns="text").assign(**dict(zip(("n_tokens", "n_common", "common", "others"), zip(*rows))))

    kind = docs.schema["id"].dataType.simpleString()
    rows = saved(docs.select("id", "print", "held_out", "text").mapInPandas(
        score, f"id {kind}, print bigint, held_out boolean, n_tokens bigint, n_common bigint, common double, "
               "others array<binary>").withColumn("row", F.monotonically_increasing_id()), "token-scores")
    rest = (rows.select("row", F.explode("others").alias("word")).join(counts, "word", "left")
            .groupBy("row").agg(F.count("n").alias("rare"),
                                F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.5) / F.lit(under))).alias("other")))
    return (rows.drop("others").join(rest, "row", "left")
            .select("id", "print", "held_out", "n_tokens",
                    (F.col("n_common") + F.coalesce("rare", F.lit(0))).alias("n_known"),
                    F.lit(int(tokens)).cast("bigint").alias("train_tokens"),
                    (F.col("common") + F.coalesce("other", F.lit(0.0))).alias("base_score")))


def language_scores(docs: DataFrame, held_out: str, key: str = "doc_id", text: str = "text", depth: int = 5,
                    common: int = COMMON) -> DataFrame:
    """Log10 probability of each whole text under a context-tree model of its bytes, and of its words by count.

    Both models learn from the rows where ``held_out`` is false. ``score`` is the
    code length of the text, A-Z lower-cased, and of its end: the context-tree
    model predicts each byte from up to ``depth`` bytes before it. ``base_score``
    sums log10((c + 0.5) / (N + 0.5 (V + 1))) over words and the end, with the
    word's count c, N words in all and V different ones. Also returned: ``key``,
    ``held_out``, ``n_tokens``, ``n_known`` (words with c > 0), ``train_tokens`` (N).

    A null text is an empty one: only its end is scored. A null ``held_out``
    counts as false. Repeated rows each return a row and each teach. Without
    rows to learn from, every decision of the model is even. An empty table
    gives no rows; other columns are not read.
    """
    plain = docs.select(F.col(key).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        F.coalesce(text, F.lit("")).alias("text")).withColumn("print", F.xxhash64("text"))
    grams = saved(gram_counts(plain, "text", "held_out", depth), "grams")
    tree = _tree_scores(plain, saved(weighted_tree(grams, depth), "gram-scores"), depth, common)
    words = _word_scores(plain).withColumnRenamed("id", "own").withColumnRenamed("print", "own_print")
    same = F.col("own").eqNullSafe(F.col("id")) & (F.col("own_print") == F.col("print"))
    return words.join(tree, same).select(F.col("own").alias(key), "held_out", "n_tokens", "n_known", "train_tokens",
                                         "base_score", "score")
