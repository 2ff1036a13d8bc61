"""Toxicity scores from a factorization machine over hashed terms."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from streamfold.llm.work import saved

TERM = re.compile(r"[^\W\d_]+")
#: Terms are hashed into so many buckets.
BUCKETS = 1 << 18
#: Words whose buckets a task remembers before it starts anew.
REMEMBERED = 1 << 19


class TermBuckets:
    """The distinct buckets of a text's lower-case words; remembers the buckets of words already seen."""

    def __init__(self) -> None:
        self.seen: dict[str, int] = {}

    def __call__(self, text: str | None) -> list[int]:
        found, seen = set(), self.seen
        for word in set(TERM.findall((text or "").lower())):
            if (bucket := seen.get(word)) is None:
                if len(seen) >= REMEMBERED:
                    seen.clear()
                bucket = seen[word] = zlib.crc32(word.encode("utf-8", "surrogatepass")) % BUCKETS
            found.add(bucket)
        return sorted(found)


@dataclass
class ToxicityModel:
    """A factorization machine: bias, and one weight and one factor vector per bucket (zeros if never seen)."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, rows: list[list[int]]) -> np.ndarray:
        """Probabilities for texts given as lists of buckets."""
        out = np.full(len(rows), self.bias)
        for i, terms in enumerate(rows):
            if terms:
                v = self.factors[terms]
                out[i] += self.weights[terms].sum() + 0.5 * ((v.sum(axis=0) ** 2).sum() - (v ** 2).sum())
        return 1 / (1 + np.exp(-np.clip(out, -40, 40)))


def fit_machine(terms: np.ndarray, sizes: np.ndarray, labels: np.ndarray, rank: int = 4, epochs: int = 12, rate: float = 0.05,
                sure: float = 3.0, lasso: float = 30.0, ridge: float = 60.0, batch: int = 256, seed: int = 1) -> ToxicityModel:
    """Fit bias, weights and pairwise factors of all buckets by logistic loss with sparse Adagrad steps.

    ``terms`` holds the buckets of all texts end to end, ``sizes`` of each text.
    A weight starts at the log odds of its bucket, less ``sure`` standard errors,
    so that words of one or two texts don't explain these texts alone. ``lasso``
    holds weights to their start and ``ridge`` holds factors to zero; both count
    in texts. A step changes only buckets that its texts hold.
    """
    rng = np.random.default_rng(seed)
    ends, order, batches = np.cumsum(sizes), rng.permutation(len(sizes)), []
    counts, held_by = np.zeros((2, BUCKETS)), np.zeros((BUCKETS, 1))
    for at in range(0, len(order), batch):
        chosen = order[at:at + batch]
        held = np.concatenate([terms[ends[i] - sizes[i]:ends[i]] for i in chosen])
        text = np.repeat(np.arange(len(chosen), dtype=np.int16), sizes[chosen])
        by_term = np.argsort(held, kind="stable")
        batches.append((held[by_term], text[by_term], labels[chosen]))
        for label in (0, 1):
            counts[label] += np.bincount(held[labels[chosen][text] == label], minlength=BUCKETS)
        held_by[held] += 1
    clean, toxic = counts
    n_toxic, n_clean = labels.sum(), len(labels) - labels.sum()
    odds = np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((clean + 0.5) / (n_clean + 1))
    start = np.sign(odds) * np.maximum(np.abs(odds) - sure * np.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5)), 0)
    params = np.column_stack([start, rng.normal(0, 0.02, (BUCKETS, rank))])
    params[clean + toxic == 0] = 0
    squares = np.ones(params.shape)
    bias, bias_square = np.log((n_toxic + 0.5) / (n_clean + 0.5)), 1.0

    for _ in range(epochs):
        for at in rng.permutation(len(batches)):
            held, text, wanted = batches[at]
            if not len(held):
                continue
            own = params[held]
            sums = np.column_stack([np.bincount(text, column, len(wanted)) for column in own.T])
            own_squares = np.bincount(text, (own[:, 1:] ** 2).sum(axis=1), len(wanted))
            raw = bias + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(axis=1) - own_squares)
            error = 1 / (1 + np.exp(-np.clip(raw, -40, 40))) - wanted
            sums[:, 0] = 1
            first = np.flatnonzero(np.diff(held, prepend=-1))
            distinct = held[first]
            slope, now = np.add.reduceat((error[:, None] * sums)[text], first), params[distinct]
            slope[:, 1:] -= slope[:, :1] * now[:, 1:]
            squares[distinct] += slope ** 2
            step = rate / np.sqrt(squares[distinct])
            now -= step * slope
            step /= held_by[distinct]
            moved = now[:, 0] - start[distinct]
            now[:, 0] = start[distinct] + np.sign(moved) * np.maximum(np.abs(moved) - lasso * step[:, 0], 0)
            now[:, 1:] /= 1 + ridge * step[:, 1:]
            params[distinct] = now
            bias_square += error.sum() ** 2
            bias -= rate * error.sum() / np.sqrt(bias_square)
    return ToxicityModel(float(bias), params[:, 0].astype(np.float32), params[:, 1:].astype(np.float32))


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                 sample_rows: int = 50_000) -> ToxicityModel:
    """Learn which terms and pairs of terms mark toxic texts.

    ``labels`` holds ``key`` and ``label`` (0 or 1). At most ``sample_rows``
    labelled keys are used, chosen by a hash of the key, so what is broadcast
    and fitted is bounded at any size of ``docs``. Every hashed term of these
    texts enters the machine, as words that say nothing alone can do so in pairs.

    Rows with a null key or label teach nothing; of contradictory labels the
    higher counts. Without any labelled text the model gives every text 0.5.
    """
    chosen = (labels.filter(F.col(key).isNotNull() & F.col(label).isNotNull())
              .groupBy(F.col(key).alias("id")).agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(sample_rows))

    def terms_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buckets = TermBuckets()
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "terms": [buckets(t) for t in batch["text"]]})

    sample = saved(docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
                   .select("label", "text").mapInPandas(terms_of, "label int, terms array<int>"), "labelled-terms")
    kept = sample.select("label", "terms", F.xxhash64("label", "terms").alias("print")).toArrow().combine_chunks()
    if not kept.num_rows:
        return ToxicityModel(0.0, np.zeros(BUCKETS, np.float32), np.zeros((BUCKETS, 1), np.float32))
    kept = kept.take(pc.sort_indices(kept["print"])).combine_chunks()  # the same order in every run
    terms = kept["terms"].combine_chunks()
    return fit_machine(terms.flatten().to_numpy(), np.diff(terms.offsets.to_numpy()), kept["label"].to_numpy().astype(float))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", out: str = "toxicity") -> DataFrame:
    """Add ``out``: how likely each whole text is toxic, from 0 to 1.

    A null or empty text, or one without known terms, gets the model's bias.
    Repeated rows get equal scores; all other columns pass through unread.
    """
    @F.pandas_udf(DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        buckets = TermBuckets()
        for batch in batches:
            yield pd.Series(model.scores([buckets(t) for t in batch]))

    return docs.withColumn(out, score(F.col(text)))
