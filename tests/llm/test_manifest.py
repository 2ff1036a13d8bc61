"""The Merkle manifest against a plain one built in memory."""

from __future__ import annotations

import hashlib
import random
from itertools import groupby

import pytest

from streamfold.llm.manifest import verified_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string, root string"


def _digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row, text):
    values = [row[0], row[1], row[2], row[3], text]
    return _digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of a list of nodes and each node's siblings to the left and right, level by level."""
    paths, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, held = [], []
        for at in range(0, len(nodes), 16):
            run = nodes[at:at + 16]
            for i in range(len(run)):
                for owner in owners[at + i]:
                    paths[owner].append(("".join(run[:i]), "".join(run[i + 1:])))
            above.append(_digest(*run))
            held.append(sum(owners[at:at + 16], []))
        nodes, owners = above, held
    return nodes[0], paths


def _plain(rows):
    order = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, _leaf(r, r[4])))
    groups = [list(g) for _, g in groupby(order, key=lambda r: r[1])]
    climbed = [_climb([_leaf(r, r[4]) for r in g]) for g in groups]
    root, over = _climb([top for top, _ in climbed])
    out = []
    for group, (subroot, paths), above in zip(groups, climbed, over):
        for row, path in zip(group, paths):
            folded = _leaf(row, row[5])
            for left, right in path + above:
                folded = _digest(left, folded, right)
            proof = _digest(*[left + right for left, right in path + above])
            out.append((row[0], _leaf(row, row[4]), subroot, root, proof, folded, folded == root))
    return out


def _rows(seed: int, sizes: dict[str | None, int]) -> list[tuple]:
    """Made-up rows with nulls in any column; some texts came back changed."""
    rng, rows, ids = random.Random(seed), [], 0
    for source, size in sizes.items():
        for _ in range(size):
            ids += rng.randint(1, 9)
            text = rng.choice([None, "", "Ünï A:b", f"Text {ids}", "x" * 300])
            received = text.lower() if text and rng.random() < 0.3 else text
            rows.append((ids, source, rng.choice([None, "en", "de"]), rng.choice([None, 5]), text, received, "clash"))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("sizes", [
    {"a": 1}, {"a": 16, "b": 17, None: 1}, {"a": 4097, "É": 257, "Z": 2, "": 3},
    {f"s{i}": 1 + i % 3 for i in range(40)}])
def test_equals_a_plain_tree(spark, sizes):
    rows = _rows(len(sizes), sizes)
    got = verified_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), "received").collect()
    assert sorted(map(tuple, got)) == sorted(_plain(rows))


def test_repeated_rows_and_null_keys_keep_one_root(spark):
    rows = [(None, "a", None, None, None, None, ""), (7, "a", "en", 1, "t", "t", ""), (7, "a", "en", 1, "t", "t", ""),
            (7, "a", "en", 1, "u", "u", "")]
    for order in (rows, rows[::-1]):
        got = verified_manifest(spark.createDataFrame(order, SCHEMA), "received").collect()
        assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, _plain(rows)))


def test_an_empty_table_gives_no_rows(spark):
    assert verified_manifest(spark.createDataFrame([], SCHEMA), "received").collect() == []
