"""Quality rules: counts that any text can be held against, and likeness to a trusted set by hashed n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Buckets that n-grams of one and two tokens are hashed into.
BUCKET_BITS = 14
#: Tokens for the n-grams: a run of letters and digits, or one punctuation mark.
TOKEN = re.compile(rb"[0-9a-z\x80-\xff]+|[!-/:-@\[-`{-~]")
#: Distinct words that a task remembers, and bytes of a text that are split into words at a time.
REMEMBERED, PIECE = 1 << 19, 1 << 20

_SPACE, _SYMBOL = (np.isin(np.arange(256), list(marks)) for marks in (b" \t\n\v\f\r", b"#*$%&|<>"))
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


class _Numbers(dict):
    """Words numbered in the order they are first seen."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class _Hashes(dict):
    """64-bit hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = xxhash.xxh3_64_intdigest(word)
        return number


def _pieces(data: bytes) -> Iterator[bytes]:
    """``data`` in pieces of about a megabyte that end at white space, so that no word is cut."""
    at = 0
    while at < len(data):
        end = min(at + PIECE, len(data))
        while end < len(data) and not _SPACE[data[end]]:
            end += 1
        yield data[at:end]
        at = end


def repeated_words(words: np.ndarray) -> int:
    """How many words lie in a window of three words that occurs at least twice."""
    if len(words) < 4:
        return 0
    pairs = np.unique(words[:-1] << 32 | words[1:], return_inverse=True)[1]
    _, which, times = np.unique(pairs[:-1] << 32 | words[2:], return_inverse=True, return_counts=True)
    again = times[which] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:len(again) + shift] |= again
    return int(covered.sum())


def measures(data: bytes, numbers: dict[bytes, int]) -> tuple[int, int, int, int, int]:
    """Words, code points in them, symbols, repeated lines and repeated words of one text."""
    chars = symbols = 0
    words = [np.zeros(0, np.int64)]
    for piece in _pieces(data):
        found, codes = piece.split(), np.frombuffer(piece, np.uint8)
        words.append(np.fromiter(map(numbers.__getitem__, found), np.int64, len(found)))
        chars += int((((codes & 0xC0) != 0x80) & ~_SPACE[codes]).sum())
        symbols += int(_SYMBOL[codes].sum())
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    every = np.concatenate(words)
    return len(every), chars, symbols, len(lines) - len(set(lines)), repeated_words(every)


def ngram_buckets(data: bytes, hashes: dict[bytes, int]) -> np.ndarray:
    """The bucket of each token and of each pair of neighbouring tokens of a text, A-Z lower-cased."""
    found = [TOKEN.findall(piece.lower()) for piece in _pieces(data)]
    tokens = np.concatenate([np.zeros(0, np.uint64), *[np.fromiter(map(hashes.__getitem__, t), np.uint64, len(t)) for t in found]])
    both = np.concatenate([tokens * _MIX[0], tokens[:-1] * _MIX[1] + tokens[1:] * _MIX[2]])
    both ^= both >> np.uint64(29)
    return (both * _MIX[0] >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _forget(memory: dict) -> None:
    if len(memory) > REMEMBERED:
        memory.clear()


def fit_likeness(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
                 sample_rows: int = 100_000, prior: float = 20.0) -> np.ndarray:
    """Log-likelihood ratio of each n-gram bucket between trusted texts and the whole corpus.

    Trusted are the texts whose every ``label`` is 1. At most ``sample_rows`` of
    them are taken, by a hash of the key, which bounds what is broadcast; the
    corpus counts cover every text. A bucket starts with ``prior`` occurrences
    on average, spread as in the corpus, so that one seen rarely says little.
    Null keys and labels trust nothing. Without trusted texts all ratios are zero.
    """
    trusted = (labels.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("id")).agg(F.min(F.coalesce(label, F.lit(0))).alias("least"))
               .filter("least = 1").orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("id", F.lit(True).alias("trusted")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts = _Hashes(), np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            for body, is_trusted in zip(batch.column(0).cast(pa.binary()), batch.column(1)):
                _forget(hashes)
                found = np.bincount(ngram_buckets(body.as_py() or b"", hashes), minlength=1 << BUCKET_BITS)
                counts[0] += found
                if is_trusted.as_py():
                    counts[1] += found
        seen = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (seen, counts[0][seen], counts[1][seen])], ["bucket", "corpus", "trusted"])

    counted = (docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(F.broadcast(trusted), "id", "left")
               .select("text", "trusted").mapInArrow(count, "bucket bigint, corpus bigint, trusted bigint")
               .groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("trusted").alias("trusted")).toArrow())
    corpus, target = np.zeros(1 << BUCKET_BITS), np.zeros(1 << BUCKET_BITS)
    corpus[counted["bucket"].to_numpy()], target[counted["bucket"].to_numpy()] = counted["corpus"].to_numpy(), counted["trusted"].to_numpy()
    share, added = (corpus + 1) / (corpus + 1).sum(), prior * len(corpus)
    return np.log((target + added * share) / (target.sum() + added) / share).astype(np.float32)


def quality_rules(docs: DataFrame, likeness: np.ndarray, key: str = "doc_id", text: str = "text", min_words: int = 50,
                  max_repeated: float = 0.5, min_likeness: float = -0.1) -> DataFrame:
    """Measure every whole text and decide whether it stays: one row per row of ``docs``.

    Returns ``key``, ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal
    an earlier one), ``n_repeat_words`` (words in three-word windows that occur
    twice or more), ``base_failed`` (fewer than ``min_words`` words, or more than
    ``max_repeated`` of them repeated), ``likeness`` and ``kept``.

    ``likeness`` is the mean over a text's n-grams of the ratios that
    ``fit_likeness`` gives: how much likelier the trusted set is to hold them
    than the corpus. A text stays when the rules pass and its likeness is at
    least ``min_likeness``, so equal texts always share one fate.

    A null text is an empty one, with likeness 0, and fails for want of words.
    Repeated rows each return a row; an empty table gives none; other columns are not read.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, hashes = _Numbers(), _Hashes()
        for batch in batches:
            rows = []
            for body in batch.column(1).cast(pa.binary()):
                _forget(numbers)
                _forget(hashes)
                data = body.as_py() or b""
                buckets = ngram_buckets(data, hashes)
                rows.append((*measures(data, numbers), float(likeness[buckets].mean(dtype=np.float64)) if len(buckets) else 0.0))
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c) for c in zip(*rows)]], names)

    names = [key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "likeness"]
    kind = docs.schema[key].dataType.simpleString()
    counts = ", ".join(f"{name} bigint" for name in names[1:-1])
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return (docs.select(key, text).mapInArrow(judge, f"`{key}` {kind}, {counts}, likeness double")
            .select(*names[:-1], failed.alias("base_failed"), "likeness", (~failed & (F.col("likeness") >= min_likeness)).alias("kept")))
