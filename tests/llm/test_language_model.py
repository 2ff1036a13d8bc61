"""Context-tree scores against a plain tree that is asked bit by bit how likely one more bit is."""

from __future__ import annotations

import math
from functools import cache

import pytest

from streamfold.llm.language_model import language_scores

TEXTS = ["the cat sat", "the cat sat on the mat", "", None, "aaaaaaaa", "Ünï çode", "the dog", "THE CAT", "zzz unseen", "the cat sat"]


def _plain_scores(texts: list[bytes], learn: list[bool], depth: int) -> list[float]:
    def decisions(text):
        data = b"\0" * depth + text.lower() + b"\0"
        for at in range(depth, len(data)):
            bits = f"{data[at]:08b}"
            yield from ((bits[:i], data[at - depth:at], int(bits[i])) for i in range(8))

    counts, longer = {}, {}
    for text in (t for t, known in zip(texts, learn) if known):
        for prefix, context, bit in decisions(text):
            for d in range(depth + 1):
                node = prefix, context[depth - d:]
                counts.setdefault(node, [0, 0])[bit] += 1
                if d < depth:
                    longer.setdefault(node, set()).add((prefix, context[depth - d - 1:]))

    def estimate(zeros, ones):
        return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)

    def mean(a, b):
        return max(a, b) + math.log1p(math.exp(-abs(a - b))) - math.log(2)

    @cache
    def weighted(node):
        own = estimate(*counts.get(node, (0, 0)))
        return own if len(node[1]) == depth else mean(own, sum(map(weighted, longer.get(node, ()))))

    def with_bit(prefix, context, bit, d=0):
        node = prefix, context[depth - d:]
        zeros, ones = counts.get(node, (0, 0))
        own = estimate(zeros + (not bit), ones + bit)
        if d == depth:
            return own
        child = prefix, context[depth - d - 1:]
        others = sum(weighted(c) for c in longer.get(node, ()) if c != child)
        return mean(own, others + with_bit(prefix, context, bit, d + 1))

    return [sum(with_bit(*x) - weighted((x[0], b"")) for x in decisions(t)) / math.log(10) for t in texts]


@pytest.mark.parametrize("common", [0, 40, 1 << 20])
def test_scores_equal_a_plain_tree(spark, common):
    held = [i % 4 == 3 or text == "zzz unseen" for i, text in enumerate(TEXTS)]
    rows = [(i, text, h) for i, (text, h) in enumerate(zip(TEXTS, held))]
    docs = spark.createDataFrame([*rows, rows[1]], "doc_id long, text string, held boolean")  # one row comes twice
    texts = [(t or "").encode() for t in [*TEXTS, TEXTS[1]]]
    wanted = _plain_scores(texts, [not h for h in [*held, held[1]]], depth=2)
    got = language_scores(docs, "held", depth=2, common=common).select("doc_id", "score").collect()
    assert len(got) == len(texts)
    for row in got:
        assert row["score"] == pytest.approx(wanted[row["doc_id"]], abs=1e-4)
