"""Stopped merges, partition-wise lake reads, feed pages and vocabularies in blocks, with rows written by hand."""

from __future__ import annotations

import os

import pytest
from paperlake.plans import lake as lake_jobs
from paperlake.sources import feed_pages, paper_table
from tests.test_load import paper, papers_df

# Made-up feed page in the feed's own format.
PAGE = """<?xml version="1.0" encoding="UTF-8"?>
<feed xmlns="http://www.w3.org/2005/Atom" xmlns:arxiv="http://arxiv.org/schemas/atom">
  <title>Query results</title>
  <entry>
    <id>http://arxiv.org/abs/2610.00001v2</id>
    <updated>2026-10-03T10:00:00Z</updated>
    <published>2026-10-01T09:30:00Z</published>
    <title>Depth from
  Motion</title>
    <summary>Made up for the test.</summary>
    <author><name>Ada Example</name></author>
    <author><name>Ben Example</name></author>
    <arxiv:doi>10.1/x</arxiv:doi>
    <category term="cs.CV" scheme="s"/>
    <category term="cs.RO" scheme="s"/>
    <arxiv:primary_category term="cs.CV" scheme="s"/>
  </entry>
  <entry>
    <id>http://arxiv.org/abs/cs/0001001v1</id>
    <updated>2026-10-02T10:00:00Z</updated>
    <published>2026-10-02T09:30:00Z</published>
    <title>Grasping</title>
    <summary>Made up for the test.</summary>
    <author><name>Cem Example</name></author>
    <category term="cs.CV" scheme="s"/>
    <arxiv:primary_category term="cs.CV" scheme="s"/>
  </entry>
</feed>
"""


@pytest.fixture()
def pages(spark, scratch):
    os.makedirs(f"{scratch}/pages")
    with open(f"{scratch}/pages/1.xml", "w", encoding="utf-8") as f:
        f.write(PAGE)
    return feed_pages.read_feed_pages(spark, f"{scratch}/pages", "cs.CV")


def test_feed_pages(pages):
    first, second = pages.orderBy("published").collect()
    assert (first.short_id, first.title, first.doi) == ("2610.00001v2", "Depth from Motion", "10.1/x")
    assert [a.name for a in first.authors] == ["Ada Example", "Ben Example"]
    assert (first.primary_category, first.categories, first.query_category) == ("cs.CV", ["cs.CV", "cs.RO"], "cs.CV")
    assert (second.short_id, second.doi, second.published) == ("cs/0001001v1", None, "2026-10-02T09:30:00Z")


def test_landing_takes_the_earliest_papers_of_each_category(spark, scratch, pages):
    landed = lake_jobs.feed_to_lake(spark, pages, f"{scratch}/lake", max_results=1).collect()
    assert sorted((r.lake_category, r.arxiv_id) for r in landed) == [("cs.CV", "2610.00001"), ("cs.RO", "2610.00001")]
    every = lake_jobs.feed_to_lake(spark, pages, f"{scratch}/lake").collect()
    assert len(every) == 3


def test_a_stopped_merge_is_finished_by_the_next_one(spark, scratch, monkeypatch):
    path = f"{scratch}/papers"
    stored = [paper("old", "2022-01-10"), paper("moved", "2022-01-11"), paper("far", "2020-05-05")]
    paper_table.write_paper_table(papers_df(spark, stored), path)

    def stopped(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(paper_table, "_swap_in", stopped)
        with pytest.raises(RuntimeError, match="stopped"):
            paper_table.merge_into_paper_table(spark, path, papers_df(spark, [paper("moved", "2022-03-01")]))
    # The swap had already deleted a month when it was stopped.
    os.rename(f"{path}/pub_month=202201", f"{scratch}/lost")
    paper_table.merge_into_paper_table(spark, path, papers_df(spark, [paper("new", "2023-01-01")]))
    found = {(r.arxiv_id, r.date_published.isoformat()) for r in paper_table.read_paper_table(spark, path).collect()}
    assert found == {("old", "2022-01-10"), ("moved", "2022-03-01"), ("far", "2020-05-05"), ("new", "2023-01-01")}
    assert paper_table.finish_stopped_merges(spark, path) == 0
