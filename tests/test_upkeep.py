"""Upkeep jobs on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt

from paperlake.operators import quality
from paperlake.plans import load, upkeep
from paperlake.schemas import PAPER, PAPER_EMBEDDINGS, PAPER_KEYWORDS
from paperlake.sources import embedding_store, feed_pages, paper_table

PAGE = """<?xml version="1.0" encoding="UTF-8"?>
<a:feed xmlns:a="http://www.w3.org/2005/Atom" xmlns:x="urn:x">
  <a:title>Results</a:title>
  <a:entry><a:id>http://feed.test/api/errors</a:id><a:title>Error</a:title></a:entry>
  <a:entry>
    <a:id>http://feed.test/abs/2601.00001v2</a:id>
    <a:title> Cats &amp;
  dogs </a:title>
    <a:summary><![CDATA[a < b]]></a:summary>
    <a:author><a:name>Ann B</a:name></a:author><a:author><a:name>C. D</a:name></a:author>
    <x:primary_category term="cs.CV"/><a:category term="cs.CV"/><a:category term="cs.LG"/>
    <x:doi>  </x:doi>
  </a:entry>
</a:feed>"""


def test_feed_pages(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, PAGE[:-9]), (3, PAGE + "x"), (4, "<feed/>"), (5, None)], "page_id int, body string")
    found = {r["page_id"]: r["results"] for r in feed_pages.parse_feed_pages(pages).collect()}
    assert found[2] is None and found[3] is None and found[5] is None
    assert found[4] == []
    (result,) = found[1]
    assert result.asDict() == {
        "position": 2, "short_id": "2601.00001v2", "title": "Cats &\n  dogs", "summary": "a < b", "authors": ["Ann B", "C. D"],
        "primary_category": "cs.CV", "categories": ["cs.CV", "cs.LG"], "published": None, "updated": None, "doi": None,
        "journal_ref": None, "comment": None,
    }


def test_load_gaps(spark):
    received = [("feed", "cs.CV", 202601, "1"), ("feed", "cs.CV", 202601, "1"), ("feed", "cs.CV", 202601, "2"), ("snapshot", "cs.LG", 202602, "1")]
    received = spark.createDataFrame(received, "source string, lake_category string, lake_month int, arxiv_id string")
    lake_ids = spark.createDataFrame([("1",), ("1",)], "arxiv_id string")
    table_ids = spark.createDataFrame([("3",)], "arxiv_id string")
    gaps = quality.load_gaps(received, lake_ids, table_ids)
    assert sorted(map(tuple, gaps.collect())) == [("feed", "cs.CV", 202601, 2, 1, 2), ("snapshot", "cs.LG", 202602, 1, 0, 1)]


def _rows(spark, schema, values):
    return spark.createDataFrame([tuple(v.get(f.name) for f in schema.fields) for v in values], schema)


def test_compacted_embedding_tables(spark):
    first, second = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    vectors = [
        {"arxiv_id": "1", "embedded_at": first, "keywords": ["old"], "embedding": [1.0], "model_version": "m1"},
        {"arxiv_id": "1", "embedded_at": second, "keywords": ["a", "b", "lost"], "embedding": [2.0], "model_version": "m2"},
    ]
    words = [
        ("1", "a", 0.1, second), ("1", "a", 0.2, dt.datetime(2026, 3, 1)), ("1", "b", 0.3, first), ("1", "old", 0.4, first), ("2", "a", 0.5, first),
    ]
    words = [dict(zip(("arxiv_id", "keyword", "score", "extracted_at"), w)) for w in words]
    once = embedding_store.compact(_rows(spark, PAPER_EMBEDDINGS, vectors), _rows(spark, PAPER_KEYWORDS, words))
    for embeddings, keywords in (once, embedding_store.compact(*once)):
        assert [(r["arxiv_id"], r["model_version"], list(r["embedding"])) for r in embeddings.collect()] == [("1", "m2", [2.0])]
        assert sorted((r["arxiv_id"], r["keyword"], round(r["score"], 3)) for r in keywords.collect()) == [("1", "a", 0.1), ("1", "b", 0.3)]


def test_revisions_reach_the_table_once(spark, scratch):
    day, later = dt.date(2026, 1, 5), dt.date(2026, 2, 5)

    def papers(*rows):
        return _rows(spark, PAPER, [dict(zip(("arxiv_id", "version", "date_updated", "date_published"), r)) for r in rows])

    path = f"{scratch}/papers"
    paper_table.write_paper_table(
        papers(("same", 2, day, day), ("newer", 1, day, day), ("higher", 1, None, day), ("dated", 3, None, day), ("older", 1, later, day)), path
    )
    incoming = papers(
        ("same", 2, day, day), ("newer", 1, later, later), ("higher", 2, None, day), ("dated", 1, day, day), ("older", 9, day, day), ("new", 1, day, day)
    )
    changes = {r["arxiv_id"]: tuple(r)[1:] for r in load.sync_revisions(spark, incoming, path).collect()}
    assert changes == {
        "newer": ("updated", 1, day, 1, later),
        "higher": ("updated", 1, None, 2, None),
        "dated": ("updated", 3, None, 1, day),
        "new": ("inserted", None, None, 1, day),
    }
    stored = sorted((r["arxiv_id"], r["version"]) for r in paper_table.read_paper_table(spark, path).collect())
    assert stored == [("dated", 1), ("higher", 2), ("new", 1), ("newer", 1), ("older", 1), ("same", 2)]
    assert load.sync_revisions(spark, incoming, path).count() == 0


def test_ids_of_unreadable_pages_are_written_where_asked(spark, scratch):
    page = "<feed><entry><id>x/abs/1v1</id></entry></feed>"
    rows = [(1, "cs.CV", dt.datetime(2026, 1, 1), page), (2, "cs.CV", dt.datetime(2026, 1, 1), page[:-3])]
    spark.createDataFrame(rows, "page_id long, query_category string, fetched_at timestamp, body string").write.parquet(f"{scratch}/feed_pages.parquet")
    assert [r.page_id for r in upkeep.feed_page_scan(spark, scratch, f"{scratch}/again").collect()] == [1]
    assert [r.page_id for r in spark.read.parquet(f"{scratch}/again").collect()] == [2]
