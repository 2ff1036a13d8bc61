"""Quality rules against plain counts, and the likeness against its formula."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from streamfold.llm.quality import BUCKET_BITS, _Hashes, fit_likeness, ngram_buckets, quality_rules

SCHEMA = "doc_id long, text string, likeness string, bucket int"
LABELS = "doc_id long, quality int"


def _plain(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)


TEXTS = [None, "", " \n\t", "Ünïcode 文字 a b c", "a a a", "a a a a", "x y z x y z", "one line\none line\n\none line \n", "# | <b> & 5%",
         "no break space here", "w " * 60, " ".join(f"word{i}" for i in range(80)), "long " + "x" * (1 << 20) + " y z\n" * 3]


def test_counts_equal_plain_ones(spark):
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(TEXTS + TEXTS[:3])] + [(None, "a", "", 1)], SCHEMA)
    rows = quality_rules(docs, np.zeros(1 << BUCKET_BITS, np.float32)).collect()
    assert len(rows) == len(TEXTS) + 4
    for row in rows:
        text = "a" if row["doc_id"] is None else (TEXTS + TEXTS[:3])[row["doc_id"]]
        want = _plain(text)
        assert tuple(row)[1:6] == want, text
        assert row["base_failed"] == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert row["kept"] == (not row["base_failed"]) and row["likeness"] == 0


def test_likeness_is_the_mean_log_ratio(spark):
    """Made-up corpus: plain sentences are trusted, shouted ones are not, and one label contradicts another."""
    good = [f"the cat number {i} sat on the mat" for i in range(30)]
    bad = [f"BUY!!! now $$$ {i} $$$" for i in range(30)]
    docs = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(good + bad)], SCHEMA).repartition(4)
    labels = spark.createDataFrame([(i, int(i < 30)) for i in range(60)] + [(0, 0), (None, 1), (45, None)], LABELS)
    ratios = fit_likeness(docs, labels, prior=0.5)

    counts, trusted, added = Counter(), Counter(), 0.5 * (1 << BUCKET_BITS)
    for i, text in enumerate(good + bad):
        found = Counter(ngram_buckets(text.encode(), _Hashes()).tolist())
        counts += found
        trusted += found if 0 < i < 30 else Counter()
    total = sum(counts.values()) + (1 << BUCKET_BITS)

    def ratio(bucket):
        share = (counts[bucket] + 1) / total
        return math.log((trusted[bucket] + added * share) / (sum(trusted.values()) + added) / share)

    for row in quality_rules(docs, ratios).collect():
        buckets = ngram_buckets((good + bad)[row["doc_id"]].encode(), _Hashes()).tolist()
        assert row["likeness"] == pytest.approx(sum(map(ratio, buckets)) / len(buckets), abs=1e-5)
        assert (row["likeness"] > 0) == (row["doc_id"] < 30)


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, TEXTS[-2], "", 0)], SCHEMA)
    none = spark.createDataFrame([], LABELS)
    assert abs(fit_likeness(docs, none)).max() < 1e-5
    assert quality_rules(docs, fit_likeness(docs, none)).first()["kept"]
    assert quality_rules(docs.limit(0), fit_likeness(docs.limit(0), none)).collect() == []
