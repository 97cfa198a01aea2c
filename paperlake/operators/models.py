"""The warehouse models: staging, the taxonomy join and the two marts.

None filters or deduplicates; each has one row per paper-table row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.functions import dates, flags
from paperlake.session import broadcast_if_small

# A category dimension larger than this is joined without a broadcast.
TAXONOMY_BROADCAST_ROWS = 100_000


def stg_papers(papers: DataFrame) -> DataFrame:
    """The paper table with integer and date casts and ``is_published`` after journal_ref."""
    return papers.select(
        "arxiv_id",
        "title",
        "abstract",
        "authors",
        "primary_category",
        "all_categories",
        F.col("version").cast("bigint").alias("version"),
        "doi",
        "journal_ref",
        flags.is_published("doi", "journal_ref").alias("is_published"),
        "comment",
        F.col("date_published").cast("date").alias("date_published"),
        F.col("date_updated").cast("date").alias("date_updated"),
        F.col("submission_year").cast("bigint").alias("submission_year"),
        F.col("submission_month").cast("bigint").alias("submission_month"),
        "has_code",
        "is_survey",
    )


def int_papers_categories(stg: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Left join on primary_category = category_id, exact; unknown codes get null group and name.

    The taxonomy is a dimension of about a hundred rows; it is broadcast after a
    row count proves it small, so the paper side is never shuffled.
    """
    dim = taxonomy.select(
        F.col("category_id").alias("_category_id"),
        F.col("group").alias("category_group"),
        F.col("name").alias("category_name"),
    )
    # Repeated codes in a broken seed would multiply papers; keep one row per code.
    dim = (
        dim.where(F.col("_category_id").isNotNull())
        .groupBy("_category_id")
        .agg(F.min(F.struct("category_group", "category_name")).alias("first"))
        .select("_category_id", "first.*")
    )
    joined = stg.join(
        broadcast_if_small(dim, TAXONOMY_BROADCAST_ROWS),
        stg["primary_category"] == F.col("_category_id"),
        "left",
    )
    return joined.drop("_category_id")


def fct_papers(int_papers: DataFrame) -> DataFrame:
    """Fact mart: taxonomy name and group, renamed date parts, midnight UTC timestamp, no abstract."""
    return int_papers.select(
        "arxiv_id",
        "title",
        "authors",
        "primary_category",
        "all_categories",
        F.col("category_name").alias("category"),
        F.col("category_group").alias("subject_group"),
        "version",
        "doi",
        "journal_ref",
        "is_published",
        "comment",
        dates.utc_midnight("date_published").alias("date_published"),
        "date_updated",
        F.col("submission_year").alias("year"),
        F.col("submission_month").alias("month"),
        "has_code",
        "is_survey",
    )


def fct_papers_embeddings(int_papers: DataFrame) -> DataFrame:
    """Encoder-input mart: id, text, category code and name, publication date, year and month."""
    return int_papers.select(
        "arxiv_id",
        "title",
        "abstract",
        "primary_category",
        F.col("category_name").alias("category"),
        "date_published",
        F.col("submission_year").alias("year"),
        F.col("submission_month").alias("month"),
    )


def build_models(papers: DataFrame, taxonomy: DataFrame) -> dict[str, DataFrame]:
    """All four models, lazily, keyed by model name."""
    stg = stg_papers(papers)
    inter = int_papers_categories(stg, taxonomy)
    return {
        "stg_papers": stg,
        "int_papers_categories": inter,
        "fct_papers": fct_papers(inter),
        "fct_papers_embeddings": fct_papers_embeddings(inter),
    }
