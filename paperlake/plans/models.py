"""The warehouse models and their data tests, built from the paper table and the taxonomy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.operators import models, quality
from paperlake.sources import paper_table
from paperlake.tables import read_table


def _models(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return models.build_models(read_table(spark, tables_dir, "papers_current"), read_table(spark, tables_dir, "taxonomy"))


def stg_papers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging model: the paper table with casts and ``is_published``."""
    return _models(spark, tables_dir)["stg_papers"]


def int_papers_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged papers with the taxonomy group and name of their primary category."""
    return _models(spark, tables_dir)["int_papers_categories"]


FCT_COLUMNS = [
    "arxiv_id", "title", "authors", "primary_category", "all_categories", "category", "subject_group", "version",
    "doi", "journal_ref", "is_published", "comment", "date_published", "date_updated", "year", "month",
    "has_code", "is_survey",
]


def write_fct_papers(fct: DataFrame, path: str) -> None:
    """Write the fact mart partitioned by month of publication, clustered by primary category.

    Range partitioning on (month, category, id) splits a month holding a
    third of all papers across many tasks; each file is sorted, so category
    min/max statistics let Parquet skip files.
    """
    from paperlake.session import sized_partitions

    out = fct.withColumn(paper_table.PARTITION, (F.col("year") * 100 + F.col("month")).cast("int"))
    keys = [paper_table.PARTITION, "primary_category", "arxiv_id"]
    (
        out.repartitionByRange(sized_partitions(out), *keys)
        .sortWithinPartitions(*keys)
        .write.mode("overwrite")
        .partitionBy(paper_table.PARTITION)
        .parquet(path)
    )


def write_fct_papers_embeddings(mart: DataFrame, path: str) -> None:
    """Replace the encoder-input mart whole."""
    mart.write.mode("overwrite").parquet(path)


def fct_papers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The paper fact mart, written partitioned by month and read back."""
    from paperlake.session import scratch_path

    path = scratch_path(spark, "fct_papers")
    write_fct_papers(_models(spark, tables_dir)["fct_papers"], path)
    return spark.read.parquet(path).select(*FCT_COLUMNS)


def fct_papers_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The encoder-input mart, rebuilt whole and read back."""
    from paperlake.session import scratch_path

    path = scratch_path(spark, "fct_papers_embeddings")
    write_fct_papers_embeddings(_models(spark, tables_dir)["fct_papers_embeddings"], path)
    return spark.read.parquet(path)


def materialize(spark: SparkSession, papers: DataFrame, taxonomy: DataFrame, marts_root: str) -> DataFrame:
    """Publish staging and intermediate as temporary views and rebuild both marts whole.

    ``fct_papers`` is written partitioned by month of publication and
    clustered by primary category; ``fct_papers_embeddings`` is replaced as a
    plain table. Returns per model its row count and distinct non-null ids,
    each from one aggregate over the published model.
    """
    built = models.build_models(papers, taxonomy)
    built["stg_papers"].createOrReplaceTempView("stg_papers")
    built["int_papers_categories"].createOrReplaceTempView("int_papers_categories")
    root = marts_root.rstrip("/")
    write_fct_papers(built["fct_papers"], f"{root}/fct_papers")
    write_fct_papers_embeddings(built["fct_papers_embeddings"], f"{root}/fct_papers_embeddings")
    published = {
        "stg_papers": spark.table("stg_papers"),
        "int_papers_categories": spark.table("int_papers_categories"),
        "fct_papers": spark.read.parquet(f"{root}/fct_papers"),
        "fct_papers_embeddings": spark.read.parquet(f"{root}/fct_papers_embeddings"),
    }
    frames = [
        df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("arxiv_id").alias("distinct_ids")).select(
            F.lit(name).alias("model"), "rows", "distinct_ids"
        )
        for name, df in published.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def materialize_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild all four models from the paper table and taxonomy into a fresh marts folder."""
    from paperlake.session import scratch_path

    return materialize(
        spark,
        read_table(spark, tables_dir, "papers_current"),
        read_table(spark, tables_dir, "taxonomy"),
        scratch_path(spark, "marts"),
    )


def declared_tests(built: dict[str, DataFrame], taxonomy: DataFrame) -> list[tuple[str, DataFrame, str, str]]:
    """The 13 declared data tests as (relation, frame, column, test)."""
    tests = []
    for rel in ("stg_papers", "int_papers_categories", "fct_papers"):
        df = built[rel]
        tests += [(rel, df, "arxiv_id", "not_null"), (rel, df, "arxiv_id", "unique"), (rel, df, "primary_category", "not_null")]
    emb = built["fct_papers_embeddings"]
    tests += [("fct_papers_embeddings", emb, "arxiv_id", "not_null"), ("fct_papers_embeddings", emb, "arxiv_id", "unique")]
    tests += [("taxonomy", taxonomy, "category_id", "not_null"), ("taxonomy", taxonomy, "category_id", "unique")]
    return tests


def run_data_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure count of each of the 13 declared tests on the models and the taxonomy."""
    taxonomy = read_table(spark, tables_dir, "taxonomy")
    built = models.build_models(read_table(spark, tables_dir, "papers_current"), taxonomy)
    return quality.data_test_failures(declared_tests(built, taxonomy))


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts of the key columns of the paper table, the lake and the taxonomy."""
    return quality.check_not_null(
        {
            "papers_current": (read_table(spark, tables_dir, "papers_current"), ["arxiv_id", "primary_category"]),
            "lake_records": (read_table(spark, tables_dir, "lake_records"), ["arxiv_id"]),
            "taxonomy": (read_table(spark, tables_dir, "taxonomy"), ["category_id"]),
        }
    )


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated values of the key columns of the paper table, the lake, the snapshot and the taxonomy."""
    return quality.check_unique(
        [
            ("papers_current", read_table(spark, tables_dir, "papers_current"), "arxiv_id"),
            ("lake_records", read_table(spark, tables_dir, "lake_records"), "arxiv_id"),
            ("snapshot_entries", read_table(spark, tables_dir, "snapshot_entries"), "id"),
            ("taxonomy", read_table(spark, tables_dir, "taxonomy"), "category_id"),
        ]
    )


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts and column types of the paper table, both marts and both embedding tables."""
    built = _models(spark, tables_dir)
    return quality.table_profile(
        {
            "papers": read_table(spark, tables_dir, "papers_current"),
            "fct_papers": built["fct_papers"],
            "fct_papers_embeddings": built["fct_papers_embeddings"],
            "paper_keywords": read_table(spark, tables_dir, "paper_keywords"),
            "paper_embeddings": read_table(spark, tables_dir, "paper_vectors"),
        }
    )


def partitioned_table_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the paper table partitioned by month of publication; rows per stored month."""
    from paperlake.session import scratch_path

    path = scratch_path(spark, "papers")
    paper_table.write_paper_table(read_table(spark, tables_dir, "papers_current"), path)
    return paper_table.partition_counts(spark, path)


STG_PAPERS_SQL = """
SELECT arxiv_id, title, abstract, authors, primary_category, all_categories, version, doi, journal_ref,
       (doi IS NOT NULL OR journal_ref IS NOT NULL) AS is_published, comment, date_published, date_updated,
       submission_year, submission_month, has_code, is_survey
FROM papers_current
"""

INT_PAPERS_CATEGORIES_SQL = f"""
SELECT s.*, t."group" AS category_group, t.name AS category_name
FROM ({STG_PAPERS_SQL}) s LEFT JOIN taxonomy t ON s.primary_category = t.category_id
"""

FCT_PAPERS_SQL = f"""
SELECT arxiv_id, title, authors, primary_category, all_categories, category_name AS category,
       category_group AS subject_group, version, doi, journal_ref, is_published, comment,
       make_timestamptz(year(date_published), month(date_published), day(date_published), 0, 0, 0.0, 'UTC') AS date_published,
       date_updated, submission_year AS year, submission_month AS month, has_code, is_survey
FROM ({INT_PAPERS_CATEGORIES_SQL})
"""

FCT_PAPERS_EMBEDDINGS_SQL = f"""
SELECT arxiv_id, title, abstract, primary_category, category_name AS category, date_published,
       submission_year AS year, submission_month AS month
FROM ({INT_PAPERS_CATEGORIES_SQL})
"""

MATERIALIZE_MODELS_SQL = """
SELECT 'stg_papers' AS model, count(*) AS rows, count(DISTINCT arxiv_id) AS distinct_ids FROM papers_current
UNION ALL SELECT 'int_papers_categories', count(*), count(DISTINCT arxiv_id) FROM papers_current
UNION ALL SELECT 'fct_papers', count(*), count(DISTINCT arxiv_id) FROM papers_current
UNION ALL SELECT 'fct_papers_embeddings', count(*), count(DISTINCT arxiv_id) FROM papers_current
"""

_NN = "SELECT '{r}' AS relation, '{c}' AS column_name, 'not_null' AS test, count(*) FILTER (WHERE {c} IS NULL) AS failures FROM {t}"
_UQ = (
    "SELECT '{r}', '{c}', 'unique', (SELECT count(*) FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL "
    "GROUP BY {c} HAVING count(*) > 1))"
)
RUN_DATA_TESTS_SQL = "\nUNION ALL ".join(
    [q.format(r=r, c=c, t="papers_current") for r in ("stg_papers", "int_papers_categories", "fct_papers")
     for q, c in ((_NN, "arxiv_id"), (_UQ, "arxiv_id"), (_NN, "primary_category"))]
    + [_NN.format(r="fct_papers_embeddings", c="arxiv_id", t="papers_current"),
       _UQ.format(r="fct_papers_embeddings", c="arxiv_id", t="papers_current"),
       _NN.format(r="taxonomy", c="category_id", t="taxonomy"),
       _UQ.format(r="taxonomy", c="category_id", t="taxonomy")]
)

CHECK_NOT_NULL_SQL = """
SELECT 'papers_current' AS table_name, 'arxiv_id' AS column_name, count(*) FILTER (WHERE arxiv_id IS NULL) AS null_rows FROM papers_current
UNION ALL SELECT 'papers_current', 'primary_category', count(*) FILTER (WHERE primary_category IS NULL) FROM papers_current
UNION ALL SELECT 'lake_records', 'arxiv_id', count(*) FILTER (WHERE arxiv_id IS NULL) FROM lake_records
UNION ALL SELECT 'taxonomy', 'category_id', count(*) FILTER (WHERE category_id IS NULL) FROM taxonomy
"""

CHECK_UNIQUE_SQL = """
SELECT 'papers_current' AS table_name, 'arxiv_id' AS column_name, arxiv_id AS value, count(*) AS occurrences
FROM papers_current WHERE arxiv_id IS NOT NULL GROUP BY arxiv_id HAVING count(*) > 1
UNION ALL SELECT 'lake_records', 'arxiv_id', arxiv_id, count(*) FROM lake_records
WHERE arxiv_id IS NOT NULL GROUP BY arxiv_id HAVING count(*) > 1
UNION ALL SELECT 'snapshot_entries', 'id', id, count(*) FROM snapshot_entries
WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'taxonomy', 'category_id', category_id, count(*) FROM taxonomy
WHERE category_id IS NOT NULL GROUP BY category_id HAVING count(*) > 1
"""

PARTITIONED_TABLE_WRITE_SQL = """
SELECT CAST(year(date_published) * 100 + month(date_published) AS INTEGER) AS pub_month, count(*) AS papers
FROM papers_current GROUP BY 1
"""
