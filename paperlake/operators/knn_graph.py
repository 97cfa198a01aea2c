"""The nearest other papers of every paper, as a graph that is improved step by step.

The first graph compares vectors within groups of bounded size: random ones, and
cells of vectors that are closest to the same pivot. Then every vector's
neighbours are compared with each other, as neighbours of neighbours are often
neighbours. This is repeated until hardly any list changes. No step compares all
pairs, and no group grows with the data: large cells and the groups of vectors
that very many others name as neighbours are divided at random.

A vector is copied into every group it belongs to. Large tables are therefore
compared by sketches of one byte per component, and only the neighbours found
are compared by their full vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paperlake.operators.clustering import unit_vectors
from paperlake.operators.similarity import slices, to_matrix
from paperlake.session import durable

# Vectors of a first group, and of a group of neighbours, that are compared with each other.
GROUP_ROWS, NEIGHBOUR_ROWS = 8_000, 64
# Vectors that stand for cells, at most: 4,096 x 768 doubles is 25 MB.
PIVOTS = 4_096
# Cells that a vector belongs to.
VISITS = 2
# Neighbours kept beyond those asked for while the graph is improved.
SPARE = 5
# Neighbours beyond those asked for whose exact similarity is computed, as sketches can swap close ones.
CLOSE = 2
# The graph is finished when a smaller share of it changes in a round.
LEAST_CHANGE, MAX_ROUNDS = 0.002, 12

_EDGES = "arxiv_id string, other string, similarity double"


def latest_vectors(vectors: DataFrame) -> DataFrame:
    """(arxiv_id, unit): each paper's vector of latest embedded_at, scaled to length 1. Null and zero vectors are left out."""
    latest = vectors.groupBy("arxiv_id").agg(F.max_by("embedding", "embedded_at").alias("embedding"))
    return unit_vectors(latest.where(F.exists("embedding", lambda x: x != 0))).select("arxiv_id", "unit")


def _sketches(batches):
    """Each vector (``unit``) as signed bytes, scaled so that its largest component is 127."""
    for batch in batches:
        if len(batch):
            units = to_matrix(batch.column("unit"))
            small = np.rint(units * (127 / np.abs(units).max(1, keepdims=True))).astype(np.int8)
            yield pa.RecordBatch.from_arrays([batch.column("arxiv_id"), pa.array([row.tobytes() for row in small], pa.binary())], ["arxiv_id", "unit"])


def _units(column) -> np.ndarray:
    """The vectors of a column of full vectors or of sketches, with length 1."""
    if not pa.types.is_binary(column.type):
        return to_matrix(column)
    small = np.frombuffer(b"".join(column.to_pylist()), np.int8).reshape(len(column), -1).astype(np.float32)
    return small / np.linalg.norm(small, axis=1, keepdims=True)


def _nearest(reach: int):
    """The ``reach`` most similar vectors of the same group for each one."""

    def run(rows: pa.Table) -> pa.Table:
        ids, units = rows["arxiv_id"], _units(rows["unit"])
        count = min(reach, len(ids) - 1)
        best, similar = np.empty((len(ids), count), np.int64), np.empty((len(ids), count))
        for low, high in slices(len(ids), len(ids)):
            scores = units[low:high] @ units.T
            scores[np.arange(high - low), np.arange(low, high)] = -np.inf
            best[low:high] = np.argpartition(-scores, max(0, count - 1), axis=1)[:, :count]
            similar[low:high] = np.take_along_axis(scores, best[low:high], 1)
        at = pa.array(np.repeat(np.arange(len(ids)), count))
        return pa.table({"arxiv_id": ids.take(at), "other": ids.take(pa.array(best.ravel())), "similarity": similar.ravel()})

    return run


def _compared(batches):
    """The exact similarity of each pair of vectors ``a`` and ``b``."""
    for batch in batches:
        if len(batch):
            exact = np.einsum("ij,ij->i", to_matrix(batch.column("a")), to_matrix(batch.column("b")))
            yield pa.RecordBatch.from_arrays([batch.column("arxiv_id"), batch.column("other"), pa.array(exact)], ["arxiv_id", "other", "similarity"])


def _exact(edges: DataFrame, units: DataFrame) -> DataFrame:
    """``edges`` with the similarities of the full vectors. Each side's vectors are looked up in a hash table, so that no pair is sorted."""
    theirs = units.select(F.col("arxiv_id").alias("other"), F.col("unit").alias("b")).hint("shuffle_hash")
    ours = units.select("arxiv_id", F.col("unit").alias("a")).hint("shuffle_hash")
    return edges.select("arxiv_id", "other").join(theirs, "other").join(ours, "arxiv_id").select("arxiv_id", "other", "a", "b").mapInArrow(_compared, _EDGES)


def _cells(shared):
    """Each vector with the numbers of its closest pivots."""

    def run(batches):
        pivots = shared.value
        for batch in batches:
            if len(batch):
                scores = _units(batch.column("unit")) @ pivots.T
                cells = np.argsort(-scores, axis=1, kind="stable")[:, :VISITS]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells.tolist())], [*batch.schema.names, "cells"])

    return run


def _share(parts, seed: int = 0):
    """One of ``parts`` random parts, by id."""
    return F.pmod(F.xxhash64("arxiv_id", F.lit(seed)), parts)


def _best(edges: DataFrame, count: int) -> DataFrame:
    """Each paper's ``count`` best distinct neighbours; ``fresh`` marks those that were not there before."""
    distinct = edges.groupBy("arxiv_id", "other").agg(F.max("similarity").alias("similarity"), F.min("fresh").alias("fresh"))
    order = Window.partitionBy("arxiv_id").orderBy(F.desc("similarity"), "other")
    return distinct.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _first_graph(units: DataFrame, count: int, reach: int) -> DataFrame:
    rows = units.withColumn("part", _share(F.lit(-(-count // GROUP_ROWS)))).withColumn("cell", F.lit(-1))
    if count > GROUP_ROWS:
        pivots = units.orderBy(F.xxhash64("arxiv_id")).limit(min(PIVOTS, 2 * count // GROUP_ROWS)).select("unit").toArrow()
        shared = units.sparkSession.sparkContext.broadcast(_units(pivots["unit"]))
        placed = units.mapInArrow(_cells(shared), "arxiv_id string, unit binary, cells array<bigint>")
        placed = durable(placed.select("arxiv_id", "unit", F.explode("cells").alias("cell")))
        sizes = placed.groupBy("cell").agg(F.ceil(F.count("*") / GROUP_ROWS).alias("parts"))
        placed = placed.join(F.broadcast(sizes), "cell").withColumn("part", _share(F.col("parts"), 1)).drop("parts")
        rows = rows.unionByName(placed)
    return rows.groupBy("cell", "part").applyInArrow(_nearest(reach), _EDGES)


def _neighbours_compared(edges: DataFrame, units: DataFrame, reach: int, seed: int) -> DataFrame:
    """Pairs of vectors that share a neighbour, the best of each; groups in which nothing is fresh are left out."""
    named = edges.select(F.col("other").alias("hub"), "arxiv_id", "fresh")
    members = named.unionByName(edges.select(F.col("arxiv_id").alias("hub"), F.col("other").alias("arxiv_id"), "fresh"))
    hubs = members.groupBy("hub").agg(F.ceil(F.count("*") / NEIGHBOUR_ROWS).alias("parts"), F.max("fresh").alias("any"))
    groups = members.join(hubs.where("any"), "hub").select("hub", "arxiv_id", _share(F.col("parts"), seed).alias("part")).distinct()
    return groups.join(units, "arxiv_id").groupBy("hub", "part").applyInArrow(_nearest(reach), _EDGES)


def related_papers(vectors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most similar other papers of each one: arxiv_id, rank (from 1), related_id, similarity.

    Every paper takes part with its latest vector (``arxiv_id``, ``embedding``,
    ``embedded_at``), unless that is null or zero. Up to GROUP_ROWS papers are
    compared exactly. Beyond that the graph finds nearly all neighbours; the
    similarities given are always exact.
    """
    units = durable(latest_vectors(vectors))
    count, reach = units.count(), k + SPARE
    large = count > GROUP_ROWS
    compact = durable(units.mapInArrow(_sketches, "arxiv_id string, unit binary")) if large else units
    edges = durable(_best(_first_graph(compact, count, reach).withColumn("fresh", F.lit(True)), reach))
    for seed in range(MAX_ROUNDS if large else 0):
        found = _neighbours_compared(edges, compact, reach, seed).withColumn("fresh", F.lit(True))
        edges = durable(_best(edges.select("arxiv_id", "other", "similarity", F.lit(False).alias("fresh")).unionByName(found), reach))
        if edges.where("fresh").count() < LEAST_CHANGE * count * reach:
            break
    if large:
        edges = _best(_exact(edges.where(F.col("rank") <= k + CLOSE), units).withColumn("fresh", F.lit(False)), k)
    return edges.where(F.col("rank") <= k).select("arxiv_id", F.col("rank").cast("int").alias("rank"), F.col("other").alias("related_id"), "similarity")
