"""Benchmark items inside documents, found with a bounded number of edits."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of benchmark text that executors receive at once.
BLOCK_CHARS = 8_000_000


def plain_text(text: str | None) -> str:
    """Lower-case text with one space for each run of white space."""
    return " ".join((text or "").lower().split())


def best_match(pattern: str, text: str) -> tuple[int, int]:
    """Fewest edits that turn ``pattern`` into a part of ``text``, and where the first such part ends.

    Myers' algorithm: a column of the edit table is kept as two bit vectors of
    its differences, so each character of ``text`` costs a few operations on
    whole numbers.
    """
    masks: dict[str, int] = {}
    for i, char in enumerate(pattern):
        masks[char] = masks.get(char, 0) | 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    plus, minus, score = full, 0, len(pattern)
    best = (score, 0)
    for end, char in enumerate(text, 1):
        equal = masks.get(char, 0)
        diagonal = (((equal & plus) + plus) ^ plus) | equal | minus
        up, down = minus | ~(diagonal | plus) & full, plus & diagonal
        score += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | ~(diagonal | up) & full, up & diagonal
        if score < best[0]:
            best = (score, end)
    return best


class ItemFinder:
    """Finds the items of one benchmark block in texts.

    An item may differ in one edit per ``chars_per_edit`` characters. Cut into
    one piece more than that, at least one piece must occur unchanged, so only
    places where a piece occurs are compared in full.
    """

    def __init__(self, items: list[tuple[int, str]], chars_per_edit: int) -> None:
        self.items, self.pieces = [], ahocorasick.Automaton()
        places: dict[str, list[tuple[int, int]]] = {}
        for key, raw in items:
            if not (text := plain_text(raw)):
                continue
            budget = len(text) // chars_per_edit
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                places.setdefault(text[a:b], []).append((len(self.items), a))
            self.items.append((key, text, budget))
        for piece, where in places.items():
            self.pieces.add_word(piece, (len(piece), where))
        self.pieces.make_automaton()

    def __call__(self, raw: str | None) -> list[tuple[int, int, int]]:
        """(item, fewest edits, end of the match in ``plain_text``) for each item that the text holds."""
        text, starts, found = plain_text(raw), {}, []
        if not self.items:
            return []
        for last, (length, where) in self.pieces.iter(text):
            for item, offset in where:
                starts.setdefault(item, set()).add(last + 1 - length - offset)
        for item, begins in starts.items():
            key, pattern, budget = self.items[item]
            best, reach = (budget + 1, 0), -1
            for start in sorted(begins):
                if start <= reach:  # the window before has covered this one
                    continue
                reach = start + budget
                low = max(0, start - budget)
                edits, end = best_match(pattern, text[low:start + len(pattern) + 3 * budget + 1])
                best = min(best, (edits, low + end))
            if best[0] <= budget:
                found.append((key, *best))
        return found


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                      item: str = "item_id", item_text: str = "text", chars_per_edit: int = 20) -> DataFrame:
    """Documents that hold a benchmark item with at most one edit per ``chars_per_edit`` characters.

    Returns one row per document row and item found: ``key``, ``item``,
    ``edits`` (the fewest) and ``match_end`` (where that match ends in the
    normalised text). Case and white space are no edits. Each item is cut into
    one piece more than its edits; exact hits of pieces are searched in one
    pass over each whole text, and verified by bit-parallel edit distance.

    The benchmark is a query set held against all documents in blocks of
    bounded size. Null and empty items match nothing, null and empty texts hold
    nothing; an item shorter than ``chars_per_edit`` must occur unchanged.
    Repeated items and repeated rows each give rows of their own. Either table
    may be empty.
    """
    items = benchmark.filter(F.length(item_text) > 0).select(F.col(item).alias("item"), F.col(item_text).alias("text"))
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    found = None
    for block in range(blocks):
        rows = [(r["item"], r["text"]) for r in items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()]
        shared = docs.sparkSession.sparkContext.broadcast(rows)

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            finder = ItemFinder(shared.value, chars_per_edit)
            for batch in batches:
                hits = [(i, *hit) for i, t in zip(batch["id"], batch["text"]) for hit in finder(t)]
                yield pd.DataFrame(hits, columns=["id", "item", "edits", "match_end"])

        kinds = (docs.schema[key].dataType.simpleString(), benchmark.schema[item].dataType.simpleString())
        part = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInPandas(
            search, f"id {kinds[0]}, item {kinds[1]}, edits int, match_end bigint")
        found = part if found is None else found.unionByName(part)
    return found.select(F.col("id").alias(key), F.col("item").alias(item), "edits", "match_end")
