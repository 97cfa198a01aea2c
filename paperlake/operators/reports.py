"""Dashboard tiles and small reports over the marts and the embedding tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.functions import dates, text


def _in_date_range(fct: DataFrame, date_from, date_to) -> DataFrame:
    if date_from is not None:
        fct = fct.where(F.col("date_published") >= dates.utc_midnight(F.lit(dates.as_date(date_from))))
    if date_to is not None:
        fct = fct.where(F.col("date_published") <= dates.utc_midnight(F.lit(dates.as_date(date_to))))
    return fct


def category_distribution(fct: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """Papers per category name, optionally in an inclusive date range; null names form one group."""
    return (
        _in_date_range(fct, date_from, date_to)
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("papers"))
    )


def publication_trend(fct: DataFrame, year_from: int = 2015, year_to: int = 2026) -> DataFrame:
    """Papers per (year, category) for years in [year_from, year_to]."""
    return (
        fct.where(F.col("year").between(year_from, year_to))
        .groupBy("year", "category")
        .agg(F.count(F.lit(1)).alias("papers"))
    )


def _rates(papers: F.Column):
    return [
        F.try_divide(F.count_if(F.col("has_code")).cast("double"), papers.cast("double")).alias("code_adoption_rate"),
        F.try_divide(F.count_if(F.col("is_published")).cast("double"), papers.cast("double")).alias("published_rate"),
    ]


def scorecards(fct: DataFrame) -> DataFrame:
    """One row: total papers, code adoption rate and published rate (null when there are no papers)."""
    total = F.count(F.lit(1))
    return fct.agg(total.alias("total_papers"), *_rates(total))


def code_adoption_trend(fct: DataFrame, year_from: int = 2015, year_to: int = 2026) -> DataFrame:
    """Per (year, category): papers, code adoption rate and published rate."""
    total = F.count(F.lit(1))
    return (
        fct.where(F.col("year").between(year_from, year_to))
        .groupBy("year", "category")
        .agg(total.alias("papers"), *_rates(total))
    )


def embedding_coverage(fct: DataFrame, embeddings: DataFrame) -> DataFrame:
    """One row: papers in the fact mart and stored embedding rows (row counts, not distinct ids).

    Both sides aggregate to one row before they meet, so the join is a
    one-row broadcast.
    """
    papers = fct.agg(F.count(F.lit(1)).alias("total_papers"), F.lit(1).alias("_one"))
    embedded = embeddings.agg(F.count(F.lit(1)).alias("total_embedded"), F.lit(1).alias("_one"))
    return papers.join(F.broadcast(embedded), "_one").drop("_one")


def embedding_preview(embeddings: DataFrame, n: int = 5) -> DataFrame:
    """A peek at any ``n`` stored embedding rows; only as many are read as are shown."""
    return embeddings.limit(n).select(
        "arxiv_id",
        "keywords",
        F.size("embedding").alias("embedding_dim"),
        "embedded_at",
    )


def result_formatting(embeddings: DataFrame, papers: DataFrame) -> DataFrame:
    """Embedding length and the paper's authors joined for display."""
    authors = papers.select("arxiv_id", text.join_authors("authors").alias("authors_text"))
    return embeddings.select("arxiv_id", "embedded_at", F.size("embedding").alias("embedding_dim")).join(
        authors, "arxiv_id", "left"
    )


def keyword_paper_counts(keywords: DataFrame, papers: DataFrame) -> DataFrame:
    """Per keyword: distinct papers it tags in the fact mart and the best score seen.

    Repeated rows from retries collapse in the distinct count. The paper ids
    are joined as a semi join, which never multiplies keyword rows.
    """
    known = keywords.join(papers.select("arxiv_id"), "arxiv_id", "left_semi")
    return known.groupBy("keyword").agg(
        F.count_distinct("arxiv_id").alias("papers"), F.max("score").alias("best_score")
    )


def papers_with_keywords(embeddings: DataFrame, fct: DataFrame) -> DataFrame:
    """Stored keywords and model of each embedding row, with the paper's title and category."""
    meta = fct.select("arxiv_id", "title", "category")
    return embeddings.join(meta, "arxiv_id", "inner").select(
        "arxiv_id", "embedded_at", "title", "category", "keywords", "model_version"
    )


def category_cross_listing(papers: DataFrame) -> DataFrame:
    """Papers per (primary category, other listed category): how categories overlap.

    Each paper contributes one row per distinct other category it lists; the
    explode is per paper and bounded by its own category list.
    """
    others = papers.select(
        "arxiv_id",
        "primary_category",
        F.explode(F.array_distinct("all_categories")).alias("cross_category"),
    ).where(F.col("primary_category").isNotNull() & (F.col("cross_category") != F.col("primary_category")))
    return others.groupBy("primary_category", "cross_category").agg(F.count_distinct("arxiv_id").alias("papers"))


def late_arrival_report(feed: DataFrame) -> DataFrame:
    """Feed results landed in a later month than they were submitted, per queried category and month.

    ``late_rows`` counts landings after the submission month, ``papers`` the
    distinct papers among them and ``max_lag_days`` the longest delay from
    submission to landing. Such rows are what a month-to-date window misses.
    """
    from paperlake.functions import dates, ids

    submitted = F.try_to_timestamp(F.col("published"))
    rows = feed.where(submitted.isNotNull()).select(
        "query_category",
        dates.month_key("published").alias("submission_month"),
        ids.strip_version("short_id").alias("arxiv_id"),
        (F.year("fetched_at") * 100 + F.month("fetched_at")).cast("int").alias("landing_month"),
        F.datediff(F.to_date("fetched_at"), F.to_date(F.substring("published", 1, 10))).alias("lag_days"),
    )
    late = rows.where(F.col("landing_month") > F.col("submission_month"))
    return late.groupBy("query_category", "submission_month").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.count_distinct("arxiv_id").alias("papers"),
        F.max("lag_days").alias("max_lag_days"),
    )


def keyword_trend(keywords: DataFrame, papers: DataFrame) -> DataFrame:
    """Distinct papers tagged with each keyword per publication year, over papers in the fact mart.

    Keyword rows repeated by retries or re-runs count once per paper; the
    distinct count is computed in two aggregation levels, so a keyword that
    tags a third of all papers is still spread across tasks.
    """
    years = papers.select("arxiv_id", F.col("submission_year").alias("year"))
    tagged = keywords.select("arxiv_id", "keyword").join(years, "arxiv_id", "inner")
    return tagged.groupBy("keyword", "year").agg(F.count_distinct("arxiv_id").alias("papers"))


# Owner and name of a repository link, whatever follows the name.
_REPOSITORY = r"(?i)github\.com/([a-z0-9-]+/[a-z0-9._-]+)"


def _repositories(text_col: str) -> F.Column:
    """Distinct owner/name links of a text in lower case, without final dots and one final ``.git``."""
    links = F.regexp_extract_all(F.coalesce(text_col, F.lit("")), F.lit(_REPOSITORY), F.lit(1))
    names = F.transform(links, lambda n: F.regexp_replace(F.regexp_replace(F.lower(n), r"\.+\z", ""), r"\.git\z", ""))
    return F.array_distinct(F.filter(names, lambda n: ~F.endswith(n, F.lit("/"))))


def code_repositories(papers: DataFrame) -> DataFrame:
    """Code repositories that each paper links to, and whether its comment or abstract does.

    One row per paper and repository. Papers without a link give no row. It is
    a single pass over the papers, without a shuffle.
    """
    found = papers.select("arxiv_id", _repositories("comment").alias("of_comment"), _repositories("abstract").alias("of_abstract"))
    return found.select("*", F.explode(F.array_union("of_comment", "of_abstract")).alias("repository")).select(
        "arxiv_id",
        "repository",
        F.array_contains("of_comment", F.col("repository")).alias("in_comment"),
        F.array_contains("of_abstract", F.col("repository")).alias("in_abstract"),
    )
