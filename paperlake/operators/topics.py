"""Bursts of keywords: the months in which a keyword was used far more often than usual.

Each month of a keyword is either normal or a burst, in which the keyword is
expected BURST_FACTOR times as often. The cheapest sequence of the two states is
found by dynamic programming. Papers are counted by Spark first, so one keyword
is a series of months, however many papers use it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.session import durable

BURST_FACTOR = 3

BURSTS = pa.schema(
    [("keyword", pa.string()), ("start_month", pa.int32()), ("end_month", pa.int32()), ("papers", pa.int64()), ("strength", pa.float64())]
)


def burst_months(normal: np.ndarray, burst: np.ndarray, entry: float) -> np.ndarray:
    """Which months are bursts in the cheapest sequence, given each month's cost in both states.

    Every entry into a burst costs ``entry`` more. Of equally cheap sequences,
    the one with the fewest burst months is taken.
    """
    best = [(0.0, 0), (math.inf, 0)]
    came_from = np.zeros((len(normal), 2), dtype=np.int8)
    for month, costs in enumerate(zip(normal, burst)):
        step = []
        for state in (0, 1):
            ways = [(best[old][0] + (entry if state > old else 0.0), best[old][1], old) for old in (0, 1)]
            cost, months, came_from[month, state] = min(ways)
            step.append((cost + costs[state], months + state))
        best = step
    state, found = int(best[1] < best[0]), np.zeros(len(normal), dtype=bool)
    for month in range(len(normal) - 1, -1, -1):
        found[month] = state
        state = came_from[month, state]
    return found


def _keyword_bursts(papers: np.ndarray, first_month: int):
    """Bursts of one keyword, whose rows hold its papers per month."""
    total = int(papers.sum())

    def run(rows: pa.Table) -> pa.Table:
        used = np.zeros(len(papers))
        used[rows["month"].to_numpy() - first_month] = rows["papers"].to_numpy()
        share = used.sum() / total
        normal, burst = (-(used * math.log(q) + (papers - used) * math.log1p(-q)) for q in (share, BURST_FACTOR * share))
        inside = np.concatenate([[False], burst_months(normal, burst, math.log(len(papers))), [False]]).astype(int)
        starts, ends = np.flatnonzero(np.diff(inside) == 1), np.flatnonzero(np.diff(inside) == -1)
        name = [(m // 12 * 100 + m % 12 + 1) for m in range(first_month, first_month + len(papers))]
        keyword = rows["keyword"][0].as_py()
        found = [
            (keyword, name[a], name[b - 1], int(used[a:b].sum()), float((normal - burst)[a:b].sum())) for a, b in zip(starts, ends)
        ]
        return pa.Table.from_pylist([dict(zip(BURSTS.names, row)) for row in found], schema=BURSTS)

    return run


def emerging_topics(keywords: DataFrame, papers: DataFrame) -> DataFrame:
    """One row per burst of a keyword: keyword, start_month and end_month (YYYYMM), papers, strength.

    Counted are the dated papers that have keywords, each keyword once per paper.
    ``strength`` is how much better the months fit a burst than normal use.
    Keywords on a third of all papers or more cannot burst and are left out.
    """
    month = (F.year("date_published") * 12 + F.month("date_published") - 1).alias("month")
    dated = papers.where("date_published IS NOT NULL").groupBy("arxiv_id").agg(F.min("date_published").alias("date_published"))
    uses = durable(keywords.select("arxiv_id", "keyword").distinct().join(dated, "arxiv_id").select("arxiv_id", "keyword", month))
    monthly = uses.select("arxiv_id", "month").distinct().groupBy("month").count().toPandas()
    first = int(monthly["month"].min()) if len(monthly) else 0
    counts = np.bincount(monthly["month"].astype(int) - first, weights=monthly["count"]) if len(monthly) else np.zeros(0)

    series = uses.where("keyword IS NOT NULL").groupBy("keyword", "month").agg(F.count("*").alias("papers"))
    rare = series.groupBy("keyword").agg(F.sum("papers").alias("n")).where(BURST_FACTOR * F.col("n") < int(counts.sum())).select("keyword")
    return series.join(rare, "keyword").groupBy("keyword").applyInArrow(
        _keyword_bursts(counts, first), "keyword string, start_month int, end_month int, papers long, strength double"
    )
