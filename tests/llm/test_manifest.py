"""The manifest against trees built in one piece."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from paperlake.llm import manifest

SCHEMA = "id long, group string, text string, changed boolean, path string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([h(*levels[-1][i : i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def siblings(levels, at):
    out = []
    for level in levels[:-1]:
        left = at // 2 * 2
        out.append((level[left:at], level[at + 1 : left + 2]))
        at //= 2
    return out


def leaves_of(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    leaf = manifest.leaf_digest(F.col("id"), F.col("text"))
    other = manifest.leaf_digest(F.col("id"), F.lit("another text"))
    return df.withColumn("leaf", leaf).withColumn("received", F.when(F.col("changed"), other).otherwise(leaf))


def expected(rows):
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for i, group, text, changed, _ in rows:
        groups.setdefault(group, []).append((i, h(field(i), field(text)), h(field(i), field("another text")) if changed else None))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    for g in names:
        groups[g].sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    trees = {g: tree([r[1] for r in groups[g]]) for g in names}
    top = tree([trees[g][-1][0] for g in names])
    out = []
    for number, g in enumerate(names):
        for at, (i, leaf, other) in enumerate(groups[g]):
            path = siblings(trees[g], at) + siblings(top, number)
            node = other or leaf
            for before, after in path:
                node = h(*before, node, *after)
            proof = h(*[s for before, after in path for s in before + after])
            out.append((i, leaf, trees[g][-1][0], top[-1][0], proof, node, other is None))
    return out


def key(row):
    return tuple((v is None, v) for v in row)


def test_matches_trees_in_one_piece(spark):
    rows = [(i * 7 % 1000, "hot", f"text {i}", i % 9 == 0, "x") for i in range(700)]
    rows += [(i, None, None if i % 2 else "é" * i, i == 3, "x") for i in range(5)]
    rows += [(1, "", "", False, "x"), (None, "lone", None, True, "x"), (4, "b", "same", False, "x"), (4, "b", "same", False, "x"), (None, "b", "", False, None)]
    found = [tuple(r) for r in manifest.verify(leaves_of(spark, rows)).collect()]
    assert sorted(found, key=key) == sorted(expected(rows), key=key)


def test_version_shares_untouched_nodes():
    tree_ = manifest.BlockTree([h(str(i)) for i in range(200)], whole=True)
    top, nodes = tree_.top, len(tree_.digests)
    assert tree_.replaced(77, h("other")) != top
    assert len(tree_.digests) == nodes + len(tree_.levels)
    assert tree_.top == top
    assert tree_.replaced(77, h("77")) == top


@pytest.mark.parametrize("rows", [[], [(5, "only", "t", False, None)]])
def test_few_rows(spark, rows):
    found = [tuple(r) for r in manifest.verify(leaves_of(spark, rows)).collect()]
    assert found == (expected(rows) if rows else [])
