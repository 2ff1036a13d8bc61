"""Page recommendations against a plain version, with ties and one visitor of very many pages."""

from __future__ import annotations

import random
from collections import Counter

from streamfold.plans.recommendations import recommend


def _plain(views: set[tuple[str, str]]) -> set[tuple]:
    seen: dict[str, set[str]] = {}
    for user, page in views:
        seen.setdefault(user, set()).add(page)
    shared = Counter((a, b) for pages in seen.values() for a in pages for b in pages if a != b)
    near: dict[str, list] = {}
    for (a, b), n in shared.items():
        near.setdefault(a, []).append((-n, b))
    near = {a: sorted(found)[:10] for a, found in near.items()}
    out = set()
    for user, pages in seen.items():
        scores = Counter()
        for page in pages:
            for n, other in near.get(page, []):
                if other not in pages:
                    scores[other] -= n
        out |= {(user, i + 1, page, score) for i, (score, page) in enumerate(sorted((-s, p) for p, s in scores.items())[:5])}
    return {(u, i, p, -s) for u, i, p, s in out}


def test_equals_a_plain_version(spark):
    rng = random.Random(2)
    pages = [f"/p/{i}" for i in range(120)] + ["/p/É", "/p/Z"]
    views = {(f"u{rng.randint(0, 80)}", rng.choice(pages[:rng.choice([15, 122])])) for _ in range(600)}
    views |= {("busy", page) for page in pages[:110]} | {("alone", "/only")}
    frame = spark.createDataFrame(sorted(views) * 2, "user_id string, page string")
    got = {tuple(r) for r in recommend(frame, most_pages=7).collect()}
    assert got == _plain(views)
    assert len({u for u, *_ in got}) > 50 and "alone" not in {u for u, *_ in got}
