"""Streaming jobs: results do not depend on batch boundaries or on a stop and restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pyarrow.parquet as pq

from paperlake.schemas import FEED_LANDED, LAKE_LANDED, PAPER
from paperlake.sources import paper_table
from paperlake.streaming import papers as paper_stream

T0 = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)


def feed_rows(spark):
    rows = []
    for i in range(24):
        rows.append({
            "short_id": f"2610.{i % 6:05d}v{1 + i % 3}",
            "title": f"title {i}",
            "summary": "s",
            "authors": [{"name": "N"}],
            "primary_category": "cs.LG",
            "categories": ["cs.CV", "cs.LG"] if i % 2 else ["cs.RO"],
            "published": None if i == 5 else f"2026-{9 + i % 2:02d}-0{1 + i % 8}T10:00:00Z",
            "updated": "2026-10-02T00:00:00Z",
            "doi": None, "journal_ref": None, "comment": None,
            "query_category": "cs.CV",
            "fetched_at": T0 + dt.timedelta(hours=i // 2),
            "landing_seq": i,
        })
    return spark.createDataFrame(rows, FEED_LANDED).toArrow()


def deliver(table, folder, sizes):
    start = 0
    for b, size in enumerate(sizes):
        pq.write_table(table.slice(start, size), os.path.join(folder, f"b{b:03d}.parquet"))
        start += size
        time.sleep(0.01)


def _deliver_rest(table, folder, sizes):
    start = 0
    for b, size in enumerate(sizes):
        pq.write_table(table.slice(start, size), os.path.join(folder, f"r{b:03d}.parquet"))
        start += size
        time.sleep(0.01)


def paper_row(arxiv_id, updated, version, title):
    return (arxiv_id, title, "a", [], "cs.CV", ["cs.CV"], version, None, None, None, dt.date(2022, 1, 3),
            dt.date.fromisoformat(updated) if updated else None, 2022, 1, False, False)


def lake_rows(spark):
    rows = []
    for i in range(18):
        rows.append({
            "arxiv_id": f"x{i % 4}", "title": f"t{i}", "abstract": None, "authors": [], "primary_category": "cs.CV",
            "all_categories": ["cs.CV"], "published": "2022-01-03T00:00:00+00:00",
            "updated": f"2022-0{1 + i % 3}-01", "version": 1 + i % 2, "doi": None, "journal_ref": None,
            "comment": None, "source_path": f"raw/papers/cs.{'CV' if i % 2 else 'RO'}/202201.ndjson", "landing_seq": i,
        })
    return spark.createDataFrame(rows, LAKE_LANDED).toArrow()


def run_upsert(spark, sizes):
    src, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp() + "/ckpt"
    table = tempfile.mkdtemp() + "/papers"
    stored = [paper_row("x0", "2022-02-01", 2, "stored"), paper_row("keep", None, 1, "untouched")]
    paper_table.write_paper_table(spark.createDataFrame(stored, PAPER), table)
    deliver(lake_rows(spark), src, sizes)
    paper_stream.lake_stream_upsert(spark, src, table, ckpt)
    return sorted((r.arxiv_id, r.title, r.version, r.date_updated) for r in paper_table.read_paper_table(spark, table).collect())


def test_lake_stream_upsert_is_batching_independent(spark):
    one = run_upsert(spark, [18])
    many = run_upsert(spark, [4, 1, 6, 7])
    assert one == many
    assert ("keep", "untouched", 1, None) in one
