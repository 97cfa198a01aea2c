"""Cosine scoring, exact and approximate top-k, the keyword similarity join and hydration."""

from __future__ import annotations

import datetime as dt
import tracemalloc

import numpy as np
import pyarrow as pa

from paperlake.operators import ann, clustering, similarity
from paperlake.schemas import PAPER

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def vectors_df(spark, vecs, ids=None, ts=None):
    ids = ids or [f"p{i:03d}" for i in range(len(vecs))]
    ts = ts or [T0] * len(vecs)
    rows = [(a, t, [float(x) for x in v]) for a, t, v in zip(ids, ts, vecs)]
    return spark.createDataFrame(rows, "arxiv_id string, embedded_at timestamp, embedding array<double>")


def queries_df(spark, vecs):
    return spark.createDataFrame([(i + 1, [float(x) for x in v]) for i, v in enumerate(vecs)], "query_id long, embedding array<double>")


def brute_top_k(q, v, ids, k):
    qn = q / (np.linalg.norm(q, axis=1, keepdims=True) + 1e-10)
    vn = v / (np.linalg.norm(v, axis=1, keepdims=True) + 1e-10)
    d = 1 - qn @ vn.T
    out = {}
    for j in range(len(q)):
        order = sorted(range(len(v)), key=lambda i: (d[j, i], ids[i]))[:k]
        out[j + 1] = [ids[i] for i in order]
    return out


def test_cosine_example_and_zero_vector(spark):
    q = queries_df(spark, [[3, 4]])
    v = vectors_df(spark, [[4, 3], [0, 0]], ids=["a", "z"])
    got = {r.arxiv_id: r.similarity for r in similarity.cosine_similarity(q, v).collect()}
    assert round(got["a"], 4) == 0.96 and got["z"] == 0.0


def test_vector_search_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    v = rng.normal(size=(120, 16))
    v[5] = 0
    v[17] = v[3]
    q = rng.normal(size=(6, 16))
    q[2] = 0
    ids = [f"p{i:03d}" for i in range(120)]
    hits = similarity.vector_search(queries_df(spark, q), vectors_df(spark, v, ids).repartition(7), k=10)
    got = {}
    for r in hits.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.arxiv_id)
    assert got == brute_top_k(q, v, ids, 10)


def test_vector_search_returns_all_rows_of_a_small_table(spark):
    hits = similarity.vector_search(queries_df(spark, [[1, 0]]), vectors_df(spark, [[1, 1], [0, 1]]), k=10)
    assert hits.count() == 2


def test_keyword_top_n_ties_and_cut(spark):
    cands = spark.createDataFrame([(3, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0])], "term_index long, embedding array<double>")
    v = vectors_df(spark, [[2.0, 0.0], [0.0, 0.0]], ids=["a", "z"])
    rows = similarity.keyword_top_n(v, cands, "term_index", n=8).orderBy("arxiv_id", "rank").collect()
    assert [(r.arxiv_id, r.rank, r.term_index) for r in rows] == [
        ("a", 1, 1), ("a", 2, 3), ("a", 3, 2), ("z", 1, 1), ("z", 2, 2), ("z", 3, 3)
    ]


def test_search_hydrate_drops_unknown_papers_after_top_k(spark):
    v = vectors_df(spark, [[1, 0], [0.9, 0.1]], ids=["known", "gone"])
    hits = similarity.vector_search(queries_df(spark, [[1, 0]]), v, k=10)
    p = ("known", "T", "A", ["X Y", "Z W"], "cs.CV", ["cs.CV"], 1, None, None, None, dt.date(2022, 1, 3), None,
         2022, 1, False, False)
    out = similarity.search_hydrate(hits, spark.createDataFrame([p], PAPER)).collect()
    assert [(r.rank, r.arxiv_id, r.authors, r.similarity) for r in out] == [(1, "known", "X Y, Z W", 1.0)]


def test_approx_search_recall_and_exact_distances(spark):
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(8, 32))
    v = np.vstack([c + 0.3 * rng.normal(size=(40, 32)) for c in centres])
    q = centres[:5] + 0.3 * rng.normal(size=(5, 32))
    ids = [f"p{i:03d}" for i in range(len(v))]
    vdf, qdf = vectors_df(spark, v, ids), queries_df(spark, q)
    exact = {(r.query_id, r.arxiv_id): r.distance for r in similarity.vector_search(qdf, vdf, 10).collect()}
    fast = ann.approx_vector_search(qdf, vdf, 10, nlist=8, nprobe=1)
    got = {(r.query_id, r.arxiv_id): r.distance for r in fast.collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 1e-9 * max(1.0, abs(exact[k])) for k in got)
    unguarded = {(r.query_id, r.arxiv_id) for r in ann.approx_vector_search(qdf, vdf, 10, nlist=8, nprobe=2, recall_guard=False).collect()}
    assert len(unguarded & set(exact)) / len(exact) >= 0.5


def test_clusters_cover_every_row(spark):
    rng = np.random.default_rng(3)
    v = np.vstack([c + 0.05 * rng.normal(size=(20, 8)) for c in rng.normal(size=(3, 8))])
    out = clustering.embedding_clusters(vectors_df(spark, v), k=3).collect()
    assert len(out) == 60 and len({r.cluster for r in out}) == 3
    by_cluster = {}
    for i, r in enumerate(sorted(out, key=lambda r: r.arxiv_id)):
        by_cluster.setdefault(i // 20, set()).add(r.cluster)
    assert all(len(s) == 1 for s in by_cluster.values())


def test_approx_search_on_tiny_tables(spark):
    q = queries_df(spark, [[1.0, 0.0]])
    one = ann.approx_vector_search(q, vectors_df(spark, [[0.5, 0.5]]), 10).collect()
    assert [(r.rank, r.arxiv_id) for r in one] == [(1, "p000")]
    empty = spark.createDataFrame([], "arxiv_id string, embedded_at timestamp, embedding array<double>")
    assert ann.approx_vector_search(q, empty, 10).count() == 0


class _Value:
    def __init__(self, value):
        self.value = value


def _batch(v, ids):
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.string()), pa.array([0] * len(ids), pa.int64()), pa.array([list(map(float, r)) for r in v], pa.list_(pa.float64()))],
        names=["arxiv_id", "ts", "v"],
    )


def test_kernels_agree_when_sliced(monkeypatch):
    rng = np.random.default_rng(5)
    v, q = rng.normal(size=(50, 8)), rng.normal(size=(9, 8))
    ids = [f"p{i:02d}" for i in range(50)]
    qids = np.arange(1, 10)
    cands = (np.arange(9, dtype=np.int64), similarity.normalise(q))

    def run_all():
        topk = [b.to_pylist() for b in similarity._topk_fn(_Value((qids, similarity.normalise(q))), 5)([_batch(v, ids)])]
        topn = [b.to_pylist() for b in similarity._top_n_fn(_Value(cands), 3)([_batch(v, ids)])]
        pairs = [b.to_pylist() for b in similarity._pairs_fn(_Value((qids, similarity.normalise(q))))([_batch(v, ids)])]
        return sum(topk, []), sum(topn, []), sorted(sum(pairs, []), key=lambda r: (r["query_id"], r["arxiv_id"]))

    whole = run_all()
    monkeypatch.setattr(similarity, "MAX_SCORES", 7)
    sliced = run_all()
    def rounded(rows, key):
        return sorted((r["query_id"] if "query_id" in r else r["arxiv_id"], r.get("arxiv_id"), r.get("rank"),
                       r.get("candidate"), round(r[key], 12)) for r in rows)

    assert rounded(whole[0], "distance") == rounded(sliced[0], "distance")
    assert rounded(whole[1], "score") == rounded(sliced[1], "score")
    assert [round(r["similarity"], 12) for r in whole[2]] == [round(r["similarity"], 12) for r in sliced[2]]


def test_recall_guard_skips_far_clusters(spark):
    rng = np.random.default_rng(21)
    centres = rng.normal(size=(12, 32)) * 4
    v = np.vstack([c + 0.2 * rng.normal(size=(30, 32)) for c in centres])
    q = centres[:4] + 0.2 * rng.normal(size=(4, 32))
    vdf, qdf = vectors_df(spark, v), queries_df(spark, q)
    index = ann.IvfIndex(vdf, nlist=12)
    got = {(r.query_id, r.arxiv_id) for r in ann.approx_vector_search(qdf, vdf, 10, nprobe=1, index=index).collect()}
    exact = {(r.query_id, r.arxiv_id) for r in similarity.vector_search(qdf, vdf, 10).collect()}
    assert got == exact
    assert index.scanned_fraction < 0.5


def test_equal_vectors_rank_by_id_however_they_are_stored(spark):
    rng = np.random.default_rng(11)
    same, query = rng.normal(size=768), rng.normal(size=768)
    others = rng.normal(size=(40, 768))
    when = dt.datetime(2026, 1, 1)
    rows = [(f"n{i:02}", v.tolist(), when) for i, v in enumerate(others)]
    for i, name in enumerate(("c", "a", "b")):
        rows.insert(13 * i, (name, same.tolist(), when))
    vectors = spark.createDataFrame(rows, "arxiv_id string, embedding array<double>, embedded_at timestamp")
    queries = spark.createDataFrame([(1, (same + 0.1 * query).tolist())], "query_id long, embedding array<double>")
    for parts in (1, 3, 7):
        hits = similarity.vector_search(queries, vectors.repartition(parts), k=3).orderBy("rank").collect()
        assert [h.arxiv_id for h in hits] == ["a", "b", "c"]


def test_pairs_leave_a_task_in_small_batches():
    rng = np.random.default_rng(5)
    queries, vectors = rng.normal(size=(600, 4)), rng.normal(size=(5_000, 4))
    made = similarity._pairs_fn(_Value((np.arange(600), similarity.normalise(queries))))([_batch(vectors, [f"p{i}" for i in range(5_000)])])
    sizes = [len(b) for b in made]
    assert sum(sizes) == 3_000_000 and max(sizes) <= 1_000_000
