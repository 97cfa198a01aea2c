"""Cosine scoring, exact top-k search and the keyword similarity join.

Vectors are scored with numpy inside Spark tasks. The smaller side (query
vectors, candidate terms) is cut into blocks whose row count is checked before
each block is broadcast; the large side (stored embeddings) is scanned once per
block with ``mapInArrow``. Each task keeps only its running top-k per query, so
neither all pairs nor a whole group ever reach one task; a window over those
partial results, with Spark's partial group limit, picks the final k.

Similarity follows one rule everywhere: each vector is divided by (its L2 norm
+ 1e-10) in double precision and the two are multiplied, so a zero vector
scores 0 and has distance 1.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paperlake.functions import dates, text
from paperlake.session import broadcast_if_small, durable

NORM_GUARD = 1e-10
# Rows of the small side broadcast per pass: 4,096 x 768 doubles is 25 MB.
BLOCK_ROWS = 4_096
# Largest score matrix a task builds at once (1M doubles, 8 MB); bigger
# products are computed in slices of rows or queries. A row of pairs takes
# about ten times as much with its ids.
MAX_SCORES = 1_000_000
# Vectors that a task works on at once: 1,000 x 768 doubles is 6 MB.
PIECE_ROWS = 1_000


def slices(total: int, width: int):
    """(start, stop) ranges covering ``total`` items so that each slice times ``width`` stays bounded."""
    step = max(1, MAX_SCORES // max(1, width))
    for start in range(0, total, step):
        yield start, min(total, start + step)


def pieces(batches):
    """Record batches cut to PIECE_ROWS rows, which bounds the matrices built from one."""
    for batch in batches:
        for start in range(0, len(batch), PIECE_ROWS):
            yield batch.slice(start, PIECE_ROWS)


def normalise(m: np.ndarray) -> np.ndarray:
    return m / (np.linalg.norm(m, axis=1, keepdims=True) + NORM_GUARD)


def to_matrix(arr) -> np.ndarray:
    """A list<double> Arrow column as an (n, d) float64 matrix; all rows must have one length."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    n = len(arr)
    if n == 0:
        return np.zeros((0, 0))
    lengths = pc.list_value_length(arr).to_numpy(zero_copy_only=False)
    d = int(lengths[0])
    if not np.all(lengths == d):
        raise ValueError("vectors of one column must share a length")
    return np.asarray(arr.flatten().to_numpy(zero_copy_only=False), dtype=np.float64).reshape(n, d)


def _vector_rows(vectors: DataFrame, vec_col: str = "embedding") -> DataFrame:
    return vectors.where(F.col(vec_col).isNotNull()).select(
        "arxiv_id", F.unix_micros("embedded_at").alias("ts"), F.col(vec_col).cast("array<double>").alias("v")
    )


def _blocks(df: DataFrame, id_col: str, block_rows: int) -> list[DataFrame]:
    """Split ``df`` into hash blocks of about ``block_rows`` rows each."""
    n = df.count()
    k = max(1, math.ceil(n / block_rows))
    if k == 1:
        return [df]
    return [df.where(F.pmod(F.xxhash64(id_col), F.lit(k)) == b) for b in range(k)]


def _collect_block(df: DataFrame, id_col: str, vec_col: str, block_rows: int):
    """Collect one block of (id, vector) after proving its size; return ids and normalised matrix."""
    limit = 2 * block_rows
    tbl = df.select(id_col, F.col(vec_col).cast("array<double>").alias("v")).limit(limit + 1).toArrow()
    if tbl.num_rows > limit:
        raise ValueError(f"a broadcast block may hold at most {limit} vectors")
    ids = np.asarray(tbl.column(id_col).to_pylist())
    return ids, normalise(to_matrix(tbl.column("v")))


def _pairs_fn(bc):
    def run(batches):
        qids, q = bc.value
        for batch in pieces(batches):
            v = normalise(to_matrix(batch.column("v")))
            if v.shape[0] == 0 or len(qids) == 0:
                continue
            ids = np.asarray(batch.column("arxiv_id").to_pylist(), dtype=object)
            ts = batch.column("ts").to_numpy(zero_copy_only=False)
            nq = len(qids)
            for lo, hi in slices(v.shape[0], nq):
                s = v[lo:hi] @ q.T
                nv = hi - lo
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.tile(qids, nv), pa.int64()),
                        pa.array(np.repeat(ids[lo:hi], nq), pa.string()),
                        pa.array(np.repeat(ts[lo:hi], nq), pa.int64()),
                        pa.array(s.reshape(-1), pa.float64()),
                    ],
                    names=["query_id", "arxiv_id", "ts", "similarity"],
                )

    return run


def cosine_similarity(queries: DataFrame, vectors: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Similarity of every (query, stored vector) pair: the whole cross product, by definition.

    Stored vectors are scanned in place; each task scores its rows against a
    broadcast block of queries.
    """
    sc = queries.sparkSession.sparkContext
    rows = _vector_rows(vectors)
    parts = []
    for block in _blocks(queries, "query_id", block_rows):
        bc = sc.broadcast(_collect_block(block, "query_id", "embedding", block_rows))
        parts.append(rows.mapInArrow(_pairs_fn(bc), "query_id long, arxiv_id string, ts long, similarity double"))
    out = reduce(DataFrame.unionByName, parts)
    return out.select("query_id", "arxiv_id", F.timestamp_micros("ts").alias("embedded_at"), "similarity")


# Equal vectors get distances that differ in the last places, by where they stand in a batch.
TIE_PLACES = 12


def _merge_best(best, cand_d, cand_id, cand_ts, k):
    if best is not None:
        cand_d = np.concatenate([best[0], cand_d])
        cand_id = np.concatenate([best[1], cand_id])
        cand_ts = np.concatenate([best[2], cand_ts])
    order = np.lexsort((cand_ts, cand_id, np.round(cand_d, TIE_PLACES)))[:k]
    return cand_d[order], cand_id[order], cand_ts[order]


def _topk_fn(bc, k: int):
    def run(batches):
        qids, q = bc.value
        best = [None] * len(qids)
        for batch in pieces(batches):
            v = normalise(to_matrix(batch.column("v")))
            if v.shape[0] == 0 or len(qids) == 0:
                continue
            ids = np.asarray(batch.column("arxiv_id").to_pylist(), dtype=object)
            ts = batch.column("ts").to_numpy(zero_copy_only=False)
            kk = min(k, v.shape[0])
            for lo, hi in slices(len(qids), v.shape[0]):
                dist = 1.0 - v @ q[lo:hi].T
                for off in range(hi - lo):
                    j = lo + off
                    col = dist[:, off]
                    kth = np.partition(col, kk - 1)[kk - 1]
                    sel = np.flatnonzero(col <= kth + 10.0**-TIE_PLACES)
                    best[j] = _merge_best(best[j], col[sel], ids[sel], ts[sel], k)
        out_q, out_id, out_ts, out_d = [], [], [], []
        for j, b in enumerate(best):
            if b is None:
                continue
            out_q.extend([qids[j]] * len(b[0]))
            out_d.extend(b[0].tolist())
            out_id.extend(b[1].tolist())
            out_ts.extend(b[2].tolist())
        if out_q:
            yield pa.RecordBatch.from_arrays(
                [pa.array(out_q, pa.int64()), pa.array(out_id, pa.string()), pa.array(out_ts, pa.int64()),
                 pa.array(out_d, pa.float64())],
                names=["query_id", "arxiv_id", "ts", "distance"],
            )

    return run


def rank_hits(partial: DataFrame, k: int, key: str = "query_id") -> DataFrame:
    """Final top-k per query from partial top-k rows: distance, then arxiv_id, then embedded_at."""
    w = Window.partitionBy(key).orderBy(F.round("distance", TIE_PLACES), "arxiv_id", "ts")
    return (
        partial.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(key, F.col("rank").cast("int").alias("rank"), "arxiv_id",
                F.timestamp_micros("ts").alias("embedded_at"), "distance")
    )


def vector_search(queries: DataFrame, vectors: DataFrame, k: int = 10, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Exact top-k stored vectors by cosine distance for each query, best first.

    Ties go to the smaller arxiv_id, then the earlier embedded_at. Every stored
    row is a candidate, so a paper embedded twice can take two places.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    sc = queries.sparkSession.sparkContext
    rows = _vector_rows(vectors)
    parts = []
    for block in _blocks(queries, "query_id", block_rows):
        bc = sc.broadcast(_collect_block(block, "query_id", "embedding", block_rows))
        parts.append(rows.mapInArrow(_topk_fn(bc, k), "query_id long, arxiv_id string, ts long, distance double"))
    return rank_hits(reduce(DataFrame.unionByName, parts), k)


def _top_n_fn(bc, n: int):
    def run(batches):
        cand_ids, c = bc.value
        nn = min(n, len(cand_ids))
        for batch in pieces(batches):
            v = normalise(to_matrix(batch.column("v")))
            if v.shape[0] == 0 or nn == 0:
                continue
            ids = batch.column("arxiv_id").to_pylist()
            ts = batch.column("ts").to_numpy(zero_copy_only=False)
            o_id, o_ts, o_rank, o_c, o_s = [], [], [], [], []
            for lo, hi in slices(v.shape[0], len(cand_ids)):
                s = v[lo:hi] @ c.T
                r = np.round(s, 9)
                part = np.argpartition(-r, nn - 1, axis=1)[:, :nn]
                thr = np.take_along_axis(r, part, axis=1).min(axis=1)
                for off in range(hi - lo):
                    i = lo + off
                    sel = np.flatnonzero(r[off] >= thr[off])
                    order = sel[np.lexsort((cand_ids[sel], -r[off, sel]))][:nn]
                    o_id.extend([ids[i]] * nn)
                    o_ts.extend([ts[i]] * nn)
                    o_rank.extend(range(1, nn + 1))
                    o_c.extend(cand_ids[order].tolist())
                    o_s.extend(s[off, order].tolist())
            yield pa.RecordBatch.from_arrays(
                [pa.array(o_id, pa.string()), pa.array(o_ts, pa.int64()), pa.array(o_rank, pa.int32()),
                 pa.array(o_c, pa.int64()), pa.array(o_s, pa.float64())],
                names=["arxiv_id", "ts", "rank", "candidate", "score"],
            )

    return run


def keyword_top_n(
    vectors: DataFrame, candidates: DataFrame, candidate_id: str, n: int = 8, block_rows: int = 50_000
) -> DataFrame:
    """For each stored vector the ``n`` most similar candidates, best first, no threshold.

    Order: similarity rounded to 9 places descending, then candidate id
    ascending; ``n`` above the number of candidates is cut to it. The
    candidates (a bounded vocabulary) are broadcast after their size is
    checked, so the vectors are never shuffled. A vocabulary larger than one
    block is scored block by block and the partial lists are re-ranked.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    sc = vectors.sparkSession.sparkContext
    rows = _vector_rows(vectors)
    schema = "arxiv_id string, ts long, rank int, candidate long, score double"
    blocks = _blocks(candidates, candidate_id, block_rows)
    parts = []
    for block in blocks:
        ids, mat = _collect_block(block, candidate_id, "embedding", block_rows)
        order = np.argsort(ids, kind="stable")
        bc = sc.broadcast((ids[order].astype(np.int64), mat[order]))
        parts.append(rows.mapInArrow(_top_n_fn(bc, n), schema))
    out = reduce(DataFrame.unionByName, parts)
    if len(blocks) > 1:
        w = Window.partitionBy("arxiv_id", "ts").orderBy(F.round("score", 9).desc(), F.col("candidate").asc())
        out = out.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return out.select("arxiv_id", F.timestamp_micros("ts").alias("embedded_at"), "rank",
                      F.col("candidate").alias(candidate_id), "score")


def search_hydrate(hits: DataFrame, papers: DataFrame) -> DataFrame:
    """Join top-k hits to paper metadata after the top-k; hits of unknown papers drop out.

    The hits are queries times k rows. They are stored first, so that the search
    runs once, and broadcast if a count proves them small. The papers, with their
    abstracts, are then not shuffled.
    """
    hits = broadcast_if_small(durable(hits))
    meta = papers.select(
        "arxiv_id",
        "title",
        text.join_authors("authors").alias("authors"),
        dates.utc_midnight("date_published").alias("date_published"),
        "primary_category",
        "abstract",
    )
    return hits.join(meta, "arxiv_id", "inner").select(
        "query_id",
        "rank",
        "arxiv_id",
        "title",
        "authors",
        "date_published",
        "primary_category",
        "abstract",
        F.round(1 - F.col("distance"), 4).alias("similarity"),
    )
