"""Lake, snapshot, archive and seed readers and writers, round-tripped through files written here."""

from __future__ import annotations

import json
import os
import zipfile

import pytest

from paperlake.operators import ingest
from paperlake.plans import lake as lake_jobs
from paperlake.schemas import LAKE_FIELDS
from paperlake.session import configure
from paperlake.sources import  snapshot


def write_lines(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(lines) + "\n")


def record(arxiv_id, title="t", **kw):
    rec = dict.fromkeys(LAKE_FIELDS)
    rec.update(arxiv_id=arxiv_id, title=title, authors=["A B"], all_categories=["cs.CV"], version=1)
    rec.update(kw)
    return json.dumps(rec, ensure_ascii=False)


def test_snapshot_lines_with_text_behind_the_object_are_skipped(spark):
    # Made-up lines; only the first and the last are one JSON object each.
    lines = ['{"id":"1","title":"a"}', '{"id":"2"} xyz', '{"id":"3"}{"id":"4"}', '{"id":"5"},{"id":"6"}', '{"id":"7"}]',
             '{"id":"8"}}', '{"id":"9"},"x":1', '{"id":"0","title":"b","title":"b"}']
    table = configure(spark).createDataFrame([(v,) for v in lines], "value string")
    assert [(r.id, r.title) for r in snapshot.parse_snapshot_lines(table).collect()] == [("1", "a"), ("0", "b")]


def test_snapshot_scan_skips_undecodable_lines(spark):
    # Made-up snapshot lines: valid, blank, broken, single-quoted, JSON null, an array and a cut-off object.
    values = ['{"id": "0704.0010", "title": "x\u2028y", "versions": []}', "   ", "{bad", "{'id': '3'}", "null",
              "[1, 2]", '{"id": "1", "title": "cut', ' {"id": "2", "journal-ref": "J", "versions": null} ']
    lines = spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(values)], "file_name string, line_no long, value string")
    rows = snapshot.snapshot_scan(lines).orderBy("line_no").collect()
    assert [(r.line_no, r.id, r.version_count) for r in rows] == [(1, "0704.0010", 0), (8, "2", None)]
    assert rows[0].title == "x\u2028y" and rows[1].journal_ref == "J"


def test_archive_scan_reads_first_json_member(spark, scratch):
    body = "\n".join(['{"id": "a"}', "", '{"id": "b", "versions": [{"version": "v1", "created": "x"}]}'])
    with zipfile.ZipFile(f"{scratch}/first.zip", "w") as zf:
        zf.writestr("notes.txt", "not data")
        zf.writestr("meta.jsonl.json", body)
        zf.writestr("other.json", '{"id": "never"}')
    rows = snapshot.archive_scan(spark, f"{scratch}/*.zip").orderBy("line_no").collect()
    assert [(r.file_name, r.line_no, r.id, r.version_count) for r in rows] == [
        ("meta.jsonl", 1, "a", None), ("meta.jsonl", 3, "b", 1)
    ]


def test_feed_window_cross_listing(spark):
    from paperlake.tables import ORDINAL

    rows = [("2201.00001v2", "t", "s", [("N",)], "cs.LG", ["cs.LG", "cs.CV", "cs.RO"], "2022-01-15T06:00:00Z",
             "2022-01-16T00:00:00Z", None, None, None, "cs.CV", None, 0)]
    df = spark.createDataFrame(
        rows,
        "short_id string, title string, summary string, authors array<struct<name:string>>, primary_category string, "
        "categories array<string>, published string, updated string, doi string, journal_ref string, comment string, "
        f"query_category string, fetched_at timestamp, {ORDINAL} long",
    )
    out = lake_jobs.feed_window_records(df, ["cs.CV", "cs.RO"], "202201150000", "202202102359")
    got = sorted((r.lake_category, r.lake_month, r.arxiv_id, r.version, r.published) for r in out.collect())
    assert got == [("cs.CV", 202201, "2201.00001", 2, "2022-01-15T06:00:00+00:00"),
                   ("cs.RO", 202201, "2201.00001", 2, "2022-01-15T06:00:00+00:00")]
    assert ingest.feed_normalize(df).first().primary_category == "cs.LG"


def test_month_window():
    assert lake_jobs.month_window("2022-02-01") == ("202202010000", "202202012359")


def test_feed_earliest_n_without_limit_ranks_everything(spark):
    from paperlake.tables import ORDINAL

    rows = [("cs.CV", f"2201.{i:05d}", f"2022-01-{1 + i % 28:02d}T10:00:00Z", i) for i in range(80)]
    df = spark.createDataFrame(rows, f"lake_category string, arxiv_id string, published_landed string, {ORDINAL} long")
    all_rows = ingest.feed_earliest_n(df, 0).orderBy("rank").collect()
    top = ingest.feed_earliest_n(df, 5).orderBy("rank").collect()
    assert [r.rank for r in all_rows] == list(range(1, 81))
    assert [r.arxiv_id for r in top] == [r.arxiv_id for r in all_rows[:5]]
