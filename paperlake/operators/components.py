"""Connected components of a link table, by alternating star contraction.

Each round hangs every node's larger neighbours, then its smaller ones, on the
smallest node it knows. A few rounds turn each component into one star whose
centre is its smallest id. Only minimums are aggregated, so a node with very
many links costs no more memory than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.session import durable


def _with_smallest(links: DataFrame) -> DataFrame:
    """``links`` (a, b) with ``low``: the smallest id among ``a`` and all its ``b``.

    Both join sides are keyed by a struct, which the preceding aggregate is not
    partitioned by. Each side then has its own exchange, and adaptive execution
    can split the partition of a node that holds very many links.
    """
    low = links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
    return links.select(F.struct("a").alias("node"), "b").join(
        low.select(F.struct("a").alias("node"), "low"), "node"
    ).select(F.col("node.a").alias("a"), "b", "low")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _with_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Every link runs from the larger id ``a`` to the smaller id ``b``."""
    found = _with_smallest(links)
    return found.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")).where("a > b")


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked id: ``node`` and ``component``, the smallest id reachable.

    ``links`` has two id columns, ``a`` and ``b``, in any order and with any
    repeats. Ids without a link to another id are not in the result. Rows with
    a null id are ignored. An empty table gives an empty result.
    """
    stars = durable(
        links.where("a != b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    state = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        stars = durable(_small_star(_large_star(stars).distinct()).distinct())
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
