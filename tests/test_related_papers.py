"""The neighbour graph against all similarities of a small table."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from paperlake.operators import knn_graph

SCHEMA = "arxiv_id string, embedding array<double>, embedded_at timestamp"
NOW = dt.datetime(2027, 1, 1)


def exact(ids, vectors, k):
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = units @ units.T
    np.fill_diagonal(scores, -2)
    return scores, {i: np.sort(row)[-k:][0] for i, row in zip(ids, scores)}


def recall(rows, ids, vectors, k):
    scores, least = exact(ids, vectors, k)
    at = {name: i for i, name in enumerate(ids)}
    for r in rows:
        assert r.similarity == pytest.approx(scores[at[r.arxiv_id], at[r.related_id]], rel=1e-9)
    assert len({(r.arxiv_id, r.related_id) for r in rows}) == len({(r.arxiv_id, r["rank"]) for r in rows}) == len(ids) * k
    return sum(r.similarity >= least[r.arxiv_id] - 1e-9 for r in rows) / len(rows)


def test_small_tables_are_exact(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, 8))
    ids = [f"p{i}" for i in range(40)]
    rows = [(i, (3 * v).tolist(), NOW) for i, v in zip(ids, vectors)]
    rows += [("p3", [1.0] * 8, NOW - dt.timedelta(days=1)), ("zero", [0.0] * 8, NOW), ("none", None, NOW)]
    found = knn_graph.related_papers(spark.createDataFrame(rows, SCHEMA), k=10).collect()
    assert recall(found, ids, vectors, 10) == 1
    few = knn_graph.related_papers(spark.createDataFrame(rows[:3], SCHEMA), k=10).collect()
    assert sorted((r.arxiv_id, r["rank"]) for r in few) == [(f"p{i}", rank) for i in range(3) for rank in (1, 2)]
    assert knn_graph.related_papers(spark.createDataFrame(rows[:1], SCHEMA)).count() == 0
    assert knn_graph.related_papers(spark.createDataFrame([], SCHEMA)).count() == 0


def test_graph_finds_most_neighbours_in_bounded_groups(spark, monkeypatch):
    """A third of the vectors lie close together; no group may hold them all."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 12))
    vectors = np.concatenate([centres[rng.integers(0, 60, 800)] + 0.4 * rng.normal(size=(800, 12)), centres[:1] + 0.1 * rng.normal(size=(400, 12))])
    ids = [f"p{i}" for i in range(len(vectors))]
    sizes = []
    monkeypatch.setattr(knn_graph, "GROUP_ROWS", 100)
    compared = knn_graph._neighbours_compared
    monkeypatch.setattr(knn_graph, "_neighbours_compared", lambda *a: sizes.append(1) or compared(*a))
    docs = spark.createDataFrame([(i, v.tolist(), NOW) for i, v in zip(ids, vectors)], SCHEMA)
    assert recall(knn_graph.related_papers(docs, k=10).collect(), ids, vectors, 10) >= 0.9
    assert sizes


def test_groups_of_a_large_table_hold_one_byte_per_component(spark, monkeypatch):
    """A vector is copied into about thirty groups, so full vectors would fill the disks."""
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(150, 16))
    ids = [f"p{i}" for i in range(len(vectors))]
    sizes = []
    monkeypatch.setattr(knn_graph, "GROUP_ROWS", 100)
    compared = knn_graph._neighbours_compared

    def watched(edges, units, *args):
        sizes.extend(r[0] for r in units.selectExpr("octet_length(CAST(unit AS binary))").distinct().collect())
        return compared(edges, units, *args)

    monkeypatch.setattr(knn_graph, "_neighbours_compared", watched)
    docs = spark.createDataFrame([(i, v.tolist(), NOW) for i, v in zip(ids, vectors)], SCHEMA)
    assert recall(knn_graph.related_papers(docs, k=10).collect(), ids, vectors, 10) >= 0.9
    assert set(sizes) == {16}
