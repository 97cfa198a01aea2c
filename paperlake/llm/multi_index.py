"""Near-duplicate embeddings through an inverted multi-index.

Vectors are cut in half and each half has its own codebook, so that the two
codebooks form a grid of cells. Every vector lies in one cell and also visits
the nearest others, in the order in which a multi-sequence walk over both
codebooks reaches them, until the target recall. In a cell, all that meet are
compared exactly. Both ends of a link visit, so it is missed only if neither
reaches the other's cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.operators.components import connected_components
from paperlake.session import durable

SAMPLE_ROWS = 10_000
# Vectors per cell, on average, that set the size of the codebooks.
CELL_ROWS = 64
# Vectors that live in one part of a cell; a fuller cell is split.
PART_ROWS = 4096
# Distances to cells held at once while ranks are counted; one vector's at least.
RANKED_CELLS = 1 << 21


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _codebook(rows: np.ndarray, size: int, rounds: int = 8) -> np.ndarray:
    """k-means centres, started from evenly spread rows."""
    centres = rows[np.linspace(0, len(rows) - 1, size).astype(int)].copy()
    for _ in range(rounds):
        own = (rows @ centres.T - (centres**2).sum(1) / 2).argmax(1)
        counts = np.bincount(own, minlength=size)
        sums = np.stack([np.bincount(own, rows[:, i], size) for i in range(rows.shape[1])], 1)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


class MultiIndex:
    """Two codebooks and the number of cells to visit for a target recall."""

    def __init__(self, sample: np.ndarray, rows: int, threshold: float, recall: float) -> None:
        half = sample.shape[1] // 2
        size = int(min(max(2, np.sqrt(rows / CELL_ROWS)), max(1, len(sample) // 4)))
        self.books = _codebook(sample[:, :half], size), _codebook(sample[:, half:], size)
        self.visits = self._visits_for(sample[:: max(1, len(sample) // 2000)], threshold, recall)

    def _distances(self, rows: np.ndarray) -> list[np.ndarray]:
        half = self.books[0].shape[1]
        parts = rows[:, :half], rows[:, half:]
        return [(p**2).sum(1)[:, None] - 2 * p @ b.T + (b**2).sum(1) for p, b in zip(parts, self.books)]

    def walk(self, rows: np.ndarray, visits: int) -> np.ndarray:
        """The ``visits`` nearest cells of each vector, nearest first.

        The k-th nearest cell joins the i-th and j-th nearest centres for some
        i * j <= k, so only these places of the two sorted lists are merged.
        """
        first, second = self._distances(rows)
        order = first.argsort(1), second.argsort(1)
        near = np.take_along_axis(first, order[0], 1), np.take_along_axis(second, order[1], 1)
        size = first.shape[1]
        i, j = (x.ravel() for x in np.indices((min(size, visits), min(size, visits))))
        reach = (i + 1) * (j + 1) <= visits
        i, j = i[reach], j[reach]
        best = (near[0][:, i] + near[1][:, j]).argsort(1, kind="stable")[:, :visits]
        return np.take_along_axis(order[0], i[best], 1) * size + np.take_along_axis(order[1], j[best], 1)

    def ranks(self, rows: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Place of one given cell per vector in the walk over all cells, by counting those before it."""
        size = len(self.books[0])
        step = max(1, RANKED_CELLS // size**2)
        found = []
        for at in range(0, len(rows), step):
            distances = self._distances(rows[at : at + step])
            order = [d.argsort(1) for d in distances]
            first, second = (np.take_along_axis(d, o, 1) for d, o in zip(distances, order))
            i, j = ((o == c[:, None]).argmax(1) for o, c in zip(order, np.divmod(cells[at : at + step], size)))
            far = (first[:, :, None] + second[:, None, :]).reshape(len(first), -1)
            place = (i * size + j)[:, None]
            own = np.take_along_axis(far, place, 1)
            found.append(((far < own) | ((far == own) & (np.arange(size**2) < place))).sum(1))
        return np.concatenate(found)

    def _visits_for(self, sample: np.ndarray, threshold: float, recall: float) -> int:
        """Cells to visit so that either end of a link at the threshold itself reaches the other.

        The links are made from the sample: each vector is turned by just the
        widest angle that still links, in a random direction.
        """
        rng = np.random.default_rng(7)
        aside = rng.normal(size=sample.shape)
        aside = _unit(aside - (aside * sample).sum(1, keepdims=True) * sample)
        other = threshold * sample + np.sqrt(1 - threshold**2) * aside
        there, back = self.walk(sample, 1)[:, 0], self.walk(other, 1)[:, 0]
        rank = np.minimum(self.ranks(sample, back), self.ranks(other, there))
        return int(np.quantile(rank, recall, method="higher")) + 1


def _visit_rows(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index: MultiIndex = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = np.array(part.column(1).to_pylist(), np.float64)
                cells = index.walk(_unit(rows), index.visits).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([r.tobytes() for r in rows]), pa.array(list(cells), pa.list_(pa.int32()))],
                    ["vec_id", "vector", "cells"],
                )

    return run


def _group_links(linked: np.ndarray, down: np.ndarray, across: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest id that each row and column of a matrix of links reaches within it."""
    none = np.iinfo(np.int64).max
    down, across = down.copy(), across.copy()
    while True:
        rows = np.minimum(down, np.where(linked, across, none).min(1, initial=none))
        columns = np.minimum(across, np.where(linked, rows[:, None], none).min(0, initial=none))
        if (rows == down).all() and (columns == across).all():
            return rows, columns
        down, across = rows, columns


def _compare(threshold: float):
    """Rows (a, b, n): vector ``a`` has ``n`` more links and is in the same component as ``b``."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        cell = key[0].as_py()
        ids = table.column("vec_id").to_numpy()
        rows = _unit(np.frombuffer(b"".join(table.column("vector").to_pylist()), np.float64).reshape(len(ids), -1))
        cells = np.array(table.column("cells").to_pylist(), np.int32)
        lives = table.column("lives").to_numpy(zero_copy_only=False)
        home, guests = np.flatnonzero(lives), np.flatnonzero(~lives)
        out = []
        for own, block in [(True, home[i : i + 1024]) for i in range(0, len(home), 1024)] + [
            (False, guests[i : i + 1024]) for i in range(0, len(guests), 1024)
        ]:
            linked = (rows[block] @ rows[home].T >= threshold) & (ids[block][:, None] != ids[home])
            if not own:
                # The pair also meets in the guest's cell if the other visits there; it counts in the smaller cell.
                a, b = np.nonzero(linked)
                again = (cells[home[b]] == cells[block[a]][:, :1]).any(1) & (cells[block[a], 0] < cell)
                linked[a[again], b[again]] = False
            a, b = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
            if not len(a):
                continue
            linked = linked[np.ix_(a, b)]
            near_a, near_b = _group_links(linked, ids[block[a]], ids[home[b]])
            out.append((ids[block[a]], near_a, linked.sum(1)))
            out.append((ids[home[b]], near_b, np.zeros(len(b), int) if own else linked.sum(0)))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [[]] * 3
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip("abn", columns)})

    return run


def linked_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.9, recall: float = 0.98
) -> DataFrame:
    """Links between vectors with a cosine of ``threshold`` or more: vec_id, n_links, component_id, kept.

    Every row of ``vectors`` comes back: ``n_links`` counts the other vectors
    linked directly, ``component_id`` is the smallest id reachable and ``kept``
    marks the vector that has it. ``recall`` is the share of links right at the
    threshold that the index must find; closer ones are found more surely. The
    codebooks come from at most 10,000 vectors, those with the smallest hashes;
    all vectors are indexed.

    Vectors that are null, zero or hold null or non-finite components link with
    nothing, and so do those whose length is not the most common one and rows
    without an id. Ids should be unique: rows with the same id don't link with
    each other and share their links.
    """
    spark = vectors.sparkSession
    every = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = every.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    sizes = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None or sizes["size"] < 2:
        return every.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    usable = usable.where(F.size("vector") == sizes["size"])
    sample = usable.orderBy(F.xxhash64("vector"), "vec_id").select("vector").limit(SAMPLE_ROWS).toPandas()["vector"]
    index = MultiIndex(_unit(np.stack(sample.to_list())), sizes["count"], threshold, recall)
    placed = durable(
        usable.mapInArrow(_visit_rows(spark.sparkContext.broadcast(index)), "vec_id long, vector binary, cells array<int>")
    )
    home = F.get("cells", F.lit(0))
    parts = placed.groupBy(home.alias("cell")).agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")
    met = (
        placed.select("*", F.explode("cells").alias("cell"), home.alias("home"))
        .join(parts, "cell")
        .withColumn("own", F.when(F.col("cell") == F.col("home"), own).otherwise(F.lit(-1)))
        .select("*", F.explode(F.sequence(F.greatest("own", F.lit(0)), F.col("parts") - 1)).alias("part"))
        .select("cell", "part", "vec_id", "vector", "cells", (F.col("own") == F.col("part")).alias("lives"))
    )
    links = durable(met.groupBy("cell", "part").applyInArrow(_compare(threshold), "a long, b long, n long"))
    counts = links.groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n_links"))
    groups = connected_components(links.select("a", "b")).withColumnRenamed("node", "vec_id")
    component = F.coalesce("component", "vec_id")
    return (
        every.select("vec_id").join(counts, "vec_id", "left").join(groups, "vec_id", "left")
        .select(
            "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
            F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
        )
    )
