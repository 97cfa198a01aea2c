"""Approximate top-k search with an inverted-file (IVF) index over k-means clusters.

Stored vectors are assigned to their nearest cluster centre. A query scores
only the vectors of its ``nprobe`` nearest clusters. With the recall guard on,
a second pass then scans exactly those other clusters whose angular bound

    cos(max(0, angle(query, centre) - radius(cluster)))

could still reach the query's current k-th similarity, where the radius is the
largest angle between a member and its centre. What is pruned provably cannot
enter the top k, so recall is complete; the index only decides how much work
is skipped. Without the guard recall depends on ``nprobe``.

Distances are computed exactly as in exact search, so returned distances are
the exact ones.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.operators.clustering import fit_centroids, unit_vectors
from paperlake.operators.similarity import (
    BLOCK_ROWS,
    _blocks,
    _collect_block,
    TIE_PLACES,
    _merge_best,
    _vector_rows,
    normalise,
    rank_hits,
    slices,
    to_matrix,
)
from paperlake.session import durable

MARGIN = 1e-9


def _assign_fn(bc):
    def run(batches):
        centres = bc.value
        for batch in batches:
            v = normalise(to_matrix(batch.column("v")))
            if v.shape[0] == 0:
                continue
            norms = np.linalg.norm(v, axis=1)
            s = v @ centres.T
            best = np.argmax(s, axis=1)
            cos = np.where(norms > 0, s[np.arange(len(best)), best] / np.maximum(norms, 1e-300), 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("arxiv_id"), batch.column("ts"), batch.column("v"),
                 pa.array(best.astype(np.int32), pa.int32()), pa.array(cos, pa.float64())],
                names=["arxiv_id", "ts", "v", "cluster", "cos"],
            )

    return run


def assign_clusters(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Stored vectors with their nearest centre (``cluster``) and cosine to it (``cos``)."""
    centres = normalise(np.asarray(centroids, dtype=np.float64))
    bc = vectors.sparkSession.sparkContext.broadcast(centres)
    return _vector_rows(vectors).mapInArrow(
        _assign_fn(bc), "arxiv_id string, ts long, v array<double>, cluster int, cos double"
    )


class IvfIndex:
    """Cluster centres, per-cluster radii and the cluster-tagged vectors (checkpointed)."""

    def __init__(self, vectors: DataFrame, nlist: int | None = None, seed: int = 42):
        units = unit_vectors(vectors.where(F.col("embedding").isNotNull()))
        n = vectors.where(F.col("embedding").isNotNull()).count()
        self.size = n
        # Share of (query, populated cluster) pairs the last search scanned.
        self.scanned_fraction = 0.0
        self.nlist = nlist or max(1, int(round(math.sqrt(max(n, 1)))))
        self.nlist = min(self.nlist, max(n, 1))
        # A few Lloyd iterations do: centres steer work, while the recall guard keeps results exact.
        if n > 1:
            raw = fit_centroids(units, self.nlist, seed, max_iter=8)
        else:
            # Zero or one vector: a single list; its centre only needs the right length.
            first = vectors.where(F.col("embedding").isNotNull()).select("embedding").first()
            raw = np.ones((1, len(first[0]) if first else 1))
        self.centres = normalise(raw)
        self.store = durable(assign_clusters(vectors, self.centres))
        radii = {r[0]: r[1] for r in self.store.groupBy("cluster").agg(F.min("cos")).collect()}
        # Angle between a centre and its farthest member; empty clusters are never scanned.
        self.radius = np.full(len(self.centres), -1.0)
        for c, mincos in radii.items():
            self.radius[c] = math.acos(max(-1.0, min(1.0, mincos)))


def _probe_fn(bc, k: int):
    def run(batches):
        qids, q, probers = bc.value
        best = [None] * len(qids)
        for batch in batches:
            clusters = batch.column("cluster").to_numpy(zero_copy_only=False)
            if len(clusters) == 0:
                continue
            v = normalise(to_matrix(batch.column("v")))
            ids = np.asarray(batch.column("arxiv_id").to_pylist(), dtype=object)
            ts = batch.column("ts").to_numpy(zero_copy_only=False)
            for c in np.unique(clusters):
                qs = probers.get(int(c))
                if qs is None or len(qs) == 0:
                    continue
                rows = np.flatnonzero(clusters == c)
                kk = min(k, len(rows))
                for lo, hi in slices(len(qs), len(rows)):
                    dist = 1.0 - v[rows] @ q[qs[lo:hi]].T
                    for col, j in enumerate(qs[lo:hi]):
                        d = dist[:, col]
                        kth = np.partition(d, kk - 1)[kk - 1]
                        sel = np.flatnonzero(d <= kth + 10.0**-TIE_PLACES)
                        best[j] = _merge_best(best[j], d[sel], ids[rows[sel]], ts[rows[sel]], k)
        out = ([], [], [], [])
        for j, b in enumerate(best):
            if b is None:
                continue
            out[0].extend([qids[j]] * len(b[0]))
            out[1].extend(b[1].tolist())
            out[2].extend(b[2].tolist())
            out[3].extend(b[0].tolist())
        if out[0]:
            yield pa.RecordBatch.from_arrays(
                [pa.array(out[0], pa.int64()), pa.array(out[1], pa.string()), pa.array(out[2], pa.int64()),
                 pa.array(out[3], pa.float64())],
                names=["query_id", "arxiv_id", "ts", "distance"],
            )

    return run


def _probers(mask: np.ndarray) -> dict[int, np.ndarray]:
    return {int(c): np.flatnonzero(mask[:, c]) for c in range(mask.shape[1]) if mask[:, c].any()}


def _scan(index: IvfIndex, qids, q, mask, k):
    bc = index.store.sparkSession.sparkContext.broadcast((qids, q, _probers(mask)))
    return index.store.mapInArrow(_probe_fn(bc, k), "query_id long, arxiv_id string, ts long, distance double")


def approx_vector_search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    nlist: int | None = None,
    nprobe: int | None = None,
    recall_guard: bool = True,
    index: IvfIndex | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Top-k stored vectors per query through an IVF index; same columns as exact search."""
    if k < 1:
        raise ValueError("k must be at least 1")
    index = index or IvfIndex(vectors, nlist)
    if index.size == 0:
        empty = queries.sparkSession.createDataFrame([], "query_id long, arxiv_id string, ts long, distance double")
        return rank_hits(empty, k)
    nprobe = max(1, min(index.nlist, nprobe or max(1, math.ceil(index.nlist / 8))))
    populated = index.radius >= 0
    parts = []
    scanned = pairs = 0
    for block in _blocks(queries, "query_id", block_rows):
        qids, q = _collect_block(block, "query_id", "embedding", block_rows)
        if len(qids) == 0:
            continue
        qc = np.clip(q @ index.centres.T / np.maximum(np.linalg.norm(q, axis=1, keepdims=True), 1e-300), -1, 1)
        order = np.argsort(-np.where(populated, qc, -np.inf), axis=1)[:, :nprobe]
        first = np.zeros(qc.shape, dtype=bool)
        np.put_along_axis(first, order, True, axis=1)
        first &= populated
        partial = durable(_scan(index, qids, q, first, k))
        parts.append(partial)
        scanned += int(first.sum())
        pairs += int(populated.sum()) * len(qids)
        if not recall_guard:
            continue
        found = rank_hits(partial, k).groupBy("query_id").agg(F.max("distance").alias("kth"), F.count(F.lit(1)).alias("n"))
        kth = {r[0]: (r[1], r[2]) for r in found.collect()}
        threshold = np.array([1 - kth[qid][0] if kth.get(qid, (0, 0))[1] >= k else -np.inf for qid in qids])
        zero_q = np.linalg.norm(q, axis=1) == 0
        angle = np.arccos(qc)
        ub = np.cos(np.maximum(0.0, angle - np.where(populated, index.radius, 0.0)[None, :]))
        ub = np.where(zero_q[:, None], 0.0, ub)
        second = populated[None, :] & ~first & (ub >= threshold[:, None] - MARGIN)
        scanned += int(second.sum())
        if second.any():
            parts.append(_scan(index, qids, q, second, k))
    index.scanned_fraction = scanned / pairs if pairs else 0.0
    return rank_hits(reduce(DataFrame.unionByName, parts), k)
