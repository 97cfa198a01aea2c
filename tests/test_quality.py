"""Data tests, table profiles and the dashboard tiles on edge inputs."""

from __future__ import annotations

from paperlake.operators import models, quality, reports
from paperlake.schemas import PAPER, TAXONOMY


def test_staging_keeps_every_row_and_tests_count_failures(spark):
    base = (None, None, [], None, [], 1, None, None, None, None, None, 2022, 1, False, False)
    rows = [("a",) + base, ("a",) + base, (None,) + base, (None,) + base]
    papers = spark.createDataFrame([(r[0], *r[1:3], r[3], *r[4:]) for r in rows], PAPER)
    taxonomy = spark.createDataFrame([("cs.CV", "cs", "Vision", None)], TAXONOMY)
    built = models.build_models(papers, taxonomy)
    assert built["stg_papers"].count() == 4
    failures = {
        (r.relation, r.column_name, r.test): r.failures
        for r in quality.data_test_failures(
            [("stg", built["stg_papers"], "arxiv_id", "not_null"), ("stg", built["stg_papers"], "arxiv_id", "unique")]
        ).collect()
    }
    assert failures == {("stg", "arxiv_id", "not_null"): 2, ("stg", "arxiv_id", "unique"): 1}
    repeated = quality.check_unique([("stg", built["stg_papers"], "arxiv_id")]).collect()
    assert [(r.value, r.occurrences) for r in repeated] == [("a", 2)]


def test_unknown_category_gets_null_name(spark):
    p = ("x", "t", "a", [], "xx.YY", ["xx.YY"], 1, None, None, None, None, None, 2022, 1, False, False)
    papers = spark.createDataFrame([p], PAPER)
    taxonomy = spark.createDataFrame([("cs.CV", "cs", "Vision", None)], TAXONOMY)
    fct = models.build_models(papers, taxonomy)["fct_papers"]
    row = fct.first()
    assert (row.category, row.subject_group) == (None, None)
    assert [(r.category, r.papers) for r in reports.category_distribution(fct).collect()] == [(None, 1)]


def test_scorecards_without_papers(spark):
    papers = spark.createDataFrame([], PAPER)
    taxonomy = spark.createDataFrame([], TAXONOMY)
    row = reports.scorecards(models.build_models(papers, taxonomy)["fct_papers"]).first()
    assert (row.total_papers, row.code_adoption_rate, row.published_rate) == (0, None, None)


def test_taxonomy_is_broadcast(spark, sf001):
    from paperlake.tables import read_table

    built = models.build_models(read_table(spark, sf001, "papers_current"), read_table(spark, sf001, "taxonomy"))
    plan = built["fct_papers"]._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_table_profile_types(spark, sf001):
    from paperlake.plans import models as model_plans

    rows = {(r.table_name, r.column_name): (r.data_type, r.mode) for r in model_plans.table_profile(spark, sf001).collect()}
    assert rows[("papers", "authors")] == ("STRING", "REPEATED")
    assert rows[("fct_papers", "date_published")] == ("TIMESTAMP", "NULLABLE")
    assert rows[("paper_embeddings", "embedding")] == ("DOUBLE", "REPEATED")
