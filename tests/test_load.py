"""Deduplication, upserts into the partitioned paper table and lake loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T
from paperlake.plans import load as load_jobs
from paperlake.schemas import LAKE_FIELDS, LAKE_RECORD, PAPER
from paperlake.sources import paper_table


def paper(arxiv_id, published, updated=None, version=1, doi=None, title="t"):
    pub = dt.date.fromisoformat(published)
    upd = dt.date.fromisoformat(updated) if updated else None
    return (arxiv_id, title, "a", ["A B"], "cs.CV", ["cs.CV"], version, doi, None, None, pub, upd,
            pub.year, pub.month, False, False)


def papers_df(spark, rows):
    return spark.createDataFrame(rows, PAPER)


def lake_row(arxiv_id, path, published, updated, version, title="t", seq=0):
    rec = (arxiv_id, title, "abs", ["A B"], "cs.CV", ["cs.CV"], published, updated, version, None, None, None)
    return (*rec, path, seq)


def lake_df(spark, rows):
    schema = T.StructType(
        LAKE_RECORD.fields + [T.StructField("source_path", T.StringType()), T.StructField("_ordinal", T.LongType())]
    )
    return spark.createDataFrame(rows, schema)


def test_upsert_replaces_even_with_older_rows(spark, scratch):
    path = f"{scratch}/papers"
    paper_table.write_paper_table(papers_df(spark, [paper("p", "2022-01-10", "2022-06-01", 3, doi="10.1/x")]), path)
    paper_table.merge_into_paper_table(spark, path, papers_df(spark, [paper("p", "2022-01-10", "2022-01-10", 1)]))
    rows = paper_table.read_paper_table(spark, path).collect()
    assert [(r.version, r.doi) for r in rows] == [(1, None)]


def test_upsert_sets_undated_rows_aside(spark, scratch):
    path = f"{scratch}/papers"
    paper_table.write_paper_table(papers_df(spark, [paper("p", "2022-01-10")]), path)
    undated = (*paper("q", "2022-02-01")[:10], None, None, None, None, False, False)
    paper_table.merge_into_paper_table(spark, path, papers_df(spark, [undated, paper("r", "2022-03-01")]))
    assert sorted(r.arxiv_id for r in paper_table.read_paper_table(spark, path).collect()) == ["p", "r"]
    assert [r.arxiv_id for r in spark.read.parquet(f"{path}-undated").collect()] == ["q"]


def test_upsert_moves_a_paper_between_months(spark, scratch):
    path = f"{scratch}/papers"
    paper_table.write_paper_table(papers_df(spark, [paper("p", "2022-01-10"), paper("q", "2022-03-01")]), path)
    months = paper_table.merge_into_paper_table(spark, path, papers_df(spark, [paper("p", "2022-02-10")]))
    assert months == [202201, 202202]
    table = paper_table.read_paper_table(spark, path)
    assert sorted((r.arxiv_id, r.date_published.month) for r in table.collect()) == [("p", 2), ("q", 3)]
    counts = {r.pub_month: r.papers for r in paper_table.partition_counts(spark, path).collect()}
    assert counts == {202202: 1, 202203: 1}


def test_upsert_twice_changes_nothing(spark, scratch):
    path = f"{scratch}/papers"
    paper_table.write_paper_table(papers_df(spark, [paper("p", "2022-01-10"), paper("q", "2022-03-01")]), path)
    src = papers_df(spark, [paper("p", "2022-02-10", title="new"), paper("r", "2022-05-05")])
    paper_table.merge_into_paper_table(spark, path, src)
    once = sorted(paper_table.read_paper_table(spark, path).collect())
    paper_table.merge_into_paper_table(spark, path, src)
    assert sorted(paper_table.read_paper_table(spark, path).collect()) == once


def test_newer_only_merge(spark, scratch):
    path = f"{scratch}/papers"
    paper_table.write_paper_table(papers_df(spark, [paper("p", "2022-01-10", "2022-06-01", 2, title="stored")]), path)
    src = papers_df(spark, [paper("p", "2022-01-10", "2022-05-01", 9, title="older")])
    paper_table.merge_into_paper_table(spark, path, src, only_if_newer=True)
    assert paper_table.read_paper_table(spark, path).first().title == "stored"
    src = papers_df(spark, [paper("p", "2022-01-10", "2022-06-01", 3, title="newer")])
    paper_table.merge_into_paper_table(spark, path, src, only_if_newer=True)
    assert paper_table.read_paper_table(spark, path).first().title == "newer"


def test_bulk_and_monthly_loads_differ_as_documented(spark, scratch):
    rows = [
        lake_row("x", "raw/papers/cs.CV/202201.ndjson", "2022-01-03T00:00:00+00:00", "2022-06-01", 1, "jan-file", 0),
        lake_row("x", "raw/papers/cs.CV/202202.ndjson", "2022-01-03T00:00:00+00:00", "2022-03-01", 1, "feb-file", 1),
    ]
    lake = lake_df(spark, rows)
    bulk, monthly = f"{scratch}/bulk", f"{scratch}/monthly"
    load_jobs.load_range(spark, lake, bulk, bulk=True)
    load_jobs.load_range(spark, lake, monthly, bulk=False)
    assert paper_table.read_paper_table(spark, bulk).first().title == "jan-file"
    assert paper_table.read_paper_table(spark, monthly).first().title == "feb-file"


def test_monthly_equals_bulk_without_repeated_ids(spark, scratch):
    rows = [lake_row(f"id{i}", f"raw/papers/cs.CV/2022{1 + i % 12:02d}.ndjson", "2022-01-03T00:00:00+00:00",
                     "2022-06-01", 1, f"t{i}", i) for i in range(40)]
    lake = lake_df(spark, rows)
    load_jobs.load_range(spark, lake, f"{scratch}/b", bulk=True)
    load_jobs.load_range(spark, lake, f"{scratch}/m", bulk=False)
    b = sorted(paper_table.read_paper_table(spark, f"{scratch}/b").collect())
    m = sorted(paper_table.read_paper_table(spark, f"{scratch}/m").collect())
    assert b == m and len(b) == 40


def test_load_month_without_files_changes_nothing(spark, scratch):
    path = f"{scratch}/papers"
    paper_table.write_paper_table(papers_df(spark, [paper("p", "2022-01-10")]), path)
    lake = lake_df(spark, [lake_row("x", "raw/papers/cs.CV/202201.ndjson", "2022-01-03T00:00:00+00:00", "2022-06-01", 1)])
    assert load_jobs.load_month(spark, lake, path, 202305) == []
    assert [r.arxiv_id for r in paper_table.read_paper_table(spark, path).collect()] == ["p"]


def test_paper_table_read_prunes_months(spark, scratch):
    path = f"{scratch}/papers"
    paper_table.write_paper_table(papers_df(spark, [paper("p", "2022-01-10"), paper("q", "2022-03-01")]), path)
    df = paper_table.read_paper_table(spark, path, "2022-03-01", "2022-03-31")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "pub_month" in plan
    assert [r.arxiv_id for r in df.collect()] == ["q"]


def test_lake_fields_are_twelve():
    assert len(LAKE_FIELDS) == 12


def test_load_only_if_newer_keeps_newer_stored_rows(spark, scratch):
    path = f"{scratch}/papers"
    paper_table.write_paper_table(papers_df(spark, [paper("x", "2022-01-03", "2022-09-01", 3, title="stored")]), path)
    lake = lake_df(spark, [lake_row("x", "raw/papers/cs.CV/202201.ndjson", "2022-01-03T00:00:00+00:00", "2022-01-05", 1, "old")])
    load_jobs.load_range(spark, lake, path, only_if_newer=True)
    assert paper_table.read_paper_table(spark, path).first().title == "stored"
    load_jobs.load_range(spark, lake, path)
    assert paper_table.read_paper_table(spark, path).first().title == "old"


def test_sorted_writes_are_sized_from_estimates(spark):
    from paperlake.session import sized_partitions

    base = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sized_partitions(spark.range(10)) == base
    assert sized_partitions(spark.range(10**9)) > base
