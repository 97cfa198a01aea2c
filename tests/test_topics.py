"""Keyword bursts and author sketches against exhaustive versions."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os

import numpy as np
import pytest

from paperlake.operators import author_counts, topics
from paperlake.plans import dashboard

from .conftest import duck


def test_cheapest_months_as_by_trying_all():
    rng = np.random.default_rng(3)
    for months in range(1, 9):
        for _ in range(30):
            normal, burst = rng.integers(0, 4, (2, months)).astype(float)
            entry = float(rng.integers(0, 4))

            def cost(states):
                entries = sum(now > old for old, now in zip((0, *states), states))
                return (sum(b if s else n for s, n, b in zip(states, normal, burst)) + entry * entries, sum(states))

            found = tuple(topics.burst_months(normal, burst, entry).astype(int))
            assert cost(found) == min(map(cost, itertools.product((0, 1), repeat=months)))


def test_planted_burst_is_found(spark):
    """40 papers a month for 24 months; 'hot' is on one of them, but on 20 in two months a month apart."""
    papers, keywords = [], []
    for month in range(24):
        for i in range(40):
            if month == 12:
                continue
            name = f"{month}-{i}"
            papers.append((name, dt.date(2020 + month // 12, month % 12 + 1, 5)))
            keywords.append((name, "common"))
            if i < (20 if month in (11, 13) else 1):
                keywords += [(name, "hot")] * 2
            if i == 5:
                keywords.append((name, "steady"))
    papers.append(("undated", None))
    keywords += [("undated", "hot"), ("unknown", "hot"), ("0-0", None)]
    args = spark.createDataFrame(keywords, "arxiv_id string, keyword string"), spark.createDataFrame(papers, "arxiv_id string, date_published date")
    (row,) = topics.emerging_topics(*args).collect()
    assert tuple(row)[:4] == ("hot", 202012, 202102, 40)
    p = (21 + 40) / (23 * 40)
    assert row.strength == pytest.approx(2 * (20 * math.log(3) + 20 * math.log((1 - 3 * p) / (1 - p))))
    assert topics.emerging_topics(args[0].limit(0), args[1]).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_author_estimates_are_close(spark, data_root, scale):
    tables_dir = os.path.join(data_root, scale)
    exact = {r[:3]: r[3] for r in duck(tables_dir).execute(dashboard.DISTINCT_AUTHORS_SQL).fetchall()}
    got = {tuple(r)[:3]: r.authors for r in dashboard.distinct_authors(spark, tables_dir).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())


def test_authors_of_several_months_count_once(spark):
    rows = [(None, 2020, m, [f"Ann {i}", f"{i} ANN", " ", None]) for m in (1, 2) for i in range(3000)] + [("x", 2021, 1, None), ("x", 2013, 1, ["Ann"])]
    fct = spark.createDataFrame(rows, "category string, year long, month long, authors array<string>")
    found = author_counts.authors_by_range(author_counts.monthly_sketches(fct), 2019, 2021).collect()
    assert {(r.category, r.first_year, r.last_year) for r in found} == {(None, a, b) for a in (2019, 2020) for b in (2020, 2021)}
    assert all(abs(r.authors - 3000) <= 150 for r in found)


def test_bursts_of_stored_keywords(spark, data_root):
    rows = dashboard.emerging_topics(spark, os.path.join(data_root, "sf0.1")).collect()
    assert rows and all(r.start_month <= r.end_month and r.strength > 0 for r in rows)
