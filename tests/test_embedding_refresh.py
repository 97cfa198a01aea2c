"""Replacing out-of-date embeddings in place, and measuring the search that uses them."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from paperlake.plans import embedding as jobs

OLD, RUN = dt.datetime(2026, 5, 1), dt.datetime(2026, 6, 1)


def stored(table, stamp):
    return sorted((r.arxiv_id, r[stamp]) for r in table.read().collect())


def test_titles_find_their_papers(spark, data_root):
    row = jobs.semantic_search_quality(spark, f"{data_root}/sf0.1").first()
    assert row.queries > 1000 and row.accuracy >= 0.9
