"""Dashboard tiles and small reports, read from the paper table and the taxonomy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paperlake.operators import author_counts, models, reports, topics
from paperlake.session import scratch_path
from paperlake.tables import read_table


def fact_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    papers = read_table(spark, tables_dir, "papers_current")
    taxonomy = read_table(spark, tables_dir, "taxonomy")
    return models.build_models(papers, taxonomy)["fct_papers"]


def category_distribution(spark: SparkSession, tables_dir: str, date_from=None, date_to=None) -> DataFrame:
    """Paper count per category name; unknown codes form the null group."""
    return reports.category_distribution(fact_mart(spark, tables_dir), date_from, date_to)


def publication_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Papers per category per year, 2015 to 2026."""
    return reports.publication_trend(fact_mart(spark, tables_dir), 2015, 2026)


def scorecards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total papers, code adoption rate and published rate."""
    return reports.scorecards(fact_mart(spark, tables_dir))


def code_adoption_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code adoption and published rates per category per year, 2015 to 2026."""
    return reports.code_adoption_trend(fact_mart(spark, tables_dir), 2015, 2026)


def embedding_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Papers in the fact mart against stored embedding rows."""
    return reports.embedding_coverage(fact_mart(spark, tables_dir), read_table(spark, tables_dir, "paper_vectors"))


def embedding_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five stored embedding rows: id, keywords, vector length and time."""
    return reports.embedding_preview(read_table(spark, tables_dir, "paper_vectors"))


def result_formatting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vector length and display author list of each stored embedding row."""
    return reports.result_formatting(
        read_table(spark, tables_dir, "paper_vectors"), read_table(spark, tables_dir, "papers_current")
    )


def keyword_paper_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Papers tagged by each keyword, over papers in the fact mart, with the best score."""
    return reports.keyword_paper_counts(
        read_table(spark, tables_dir, "paper_keywords"), read_table(spark, tables_dir, "papers_current")
    )


def papers_with_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored keywords and embeddings joined back to the fact mart."""
    return reports.papers_with_keywords(read_table(spark, tables_dir, "paper_vectors"), fact_mart(spark, tables_dir))


FCT = """
SELECT p.*, t.name AS category, t."group" AS subject_group,
       (p.doi IS NOT NULL OR p.journal_ref IS NOT NULL) AS is_published
FROM papers_current p LEFT JOIN taxonomy t ON p.primary_category = t.category_id
"""

CATEGORY_DISTRIBUTION_SQL = f"SELECT category, count(*) AS papers FROM ({FCT}) GROUP BY category"

PUBLICATION_TREND_SQL = f"""
SELECT submission_year AS year, category, count(*) AS papers FROM ({FCT})
WHERE submission_year BETWEEN 2015 AND 2026 GROUP BY 1, 2
"""

SCORECARDS_SQL = f"""
SELECT count(*) AS total_papers,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE has_code) / count(*) END AS code_adoption_rate,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE is_published) / count(*) END AS published_rate
FROM ({FCT})
"""

CODE_ADOPTION_TREND_SQL = f"""
SELECT submission_year AS year, category, count(*) AS papers,
       count(*) FILTER (WHERE has_code) / count(*) AS code_adoption_rate,
       count(*) FILTER (WHERE is_published) / count(*) AS published_rate
FROM ({FCT}) WHERE submission_year BETWEEN 2015 AND 2026 GROUP BY 1, 2
"""

EMBEDDING_COVERAGE_SQL = """
SELECT (SELECT count(*) FROM papers_current) AS total_papers,
       (SELECT count(*) FROM paper_vectors) AS total_embedded
"""

RESULT_FORMATTING_SQL = """
SELECT v.arxiv_id, v.embedded_at, len(v.embedding) AS embedding_dim,
       array_to_string(p.authors, ', ') AS authors_text
FROM paper_vectors v LEFT JOIN papers_current p USING (arxiv_id)
"""

KEYWORD_PAPER_COUNTS_SQL = """
SELECT keyword, count(DISTINCT arxiv_id) AS papers, max(score) AS best_score
FROM paper_keywords WHERE arxiv_id IN (SELECT arxiv_id FROM papers_current) GROUP BY keyword
"""

PAPERS_WITH_KEYWORDS_SQL = f"""
SELECT v.arxiv_id, v.embedded_at, f.title, f.category, v.keywords, v.model_version
FROM paper_vectors v JOIN ({FCT}) f USING (arxiv_id)
"""


def category_cross_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Papers per (primary category, cross-listed category) in the paper table."""
    return reports.category_cross_listing(read_table(spark, tables_dir, "papers_current"))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed results landed after their submission month, per queried category and month."""
    return reports.late_arrival_report(read_table(spark, tables_dir, "feed_results"))


CATEGORY_CROSS_LISTING_SQL = """
SELECT primary_category, cross_category, count(DISTINCT arxiv_id) AS papers FROM (
  SELECT arxiv_id, primary_category, unnest(list_distinct(all_categories)) AS cross_category FROM papers_current)
WHERE primary_category IS NOT NULL AND cross_category <> primary_category
GROUP BY 1, 2
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT query_category, submission_month, count(*) AS late_rows, count(DISTINCT arxiv_id) AS papers,
       max(lag_days) AS max_lag_days
FROM (
  SELECT query_category,
         CAST(substr(published, 1, 4) || substr(published, 6, 2) AS INTEGER) AS submission_month,
         regexp_replace(short_id, 'v[0-9]+$', '') AS arxiv_id,
         CAST(strftime(timezone('UTC', fetched_at), '%Y%m') AS INTEGER) AS landing_month,
         date_diff('day', CAST(substr(published, 1, 10) AS DATE), CAST(timezone('UTC', fetched_at) AS DATE)) AS lag_days
  FROM feed_results WHERE TRY_CAST(published AS TIMESTAMPTZ) IS NOT NULL)
WHERE landing_month > submission_month
GROUP BY 1, 2
"""


def keyword_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Papers per keyword per publication year, over papers in the fact mart."""
    return reports.keyword_trend(read_table(spark, tables_dir, "paper_keywords"), read_table(spark, tables_dir, "papers_current"))


KEYWORD_TREND_SQL = """
SELECT k.keyword, p.submission_year AS year, count(DISTINCT k.arxiv_id) AS papers
FROM paper_keywords k JOIN papers_current p USING (arxiv_id)
GROUP BY 1, 2
"""


def code_repositories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code repositories linked from the comment or abstract of each stored paper."""
    return reports.code_repositories(read_table(spark, tables_dir, "papers_current"))


def distinct_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different authors per category and range of years, 2015 to 2026, answered from stored monthly sketches."""
    path = scratch_path(spark, "author-sketches")
    author_counts.monthly_sketches(fact_mart(spark, tables_dir)).write.parquet(path)
    return author_counts.authors_by_range(spark.read.parquet(path), 2015, 2026)


def emerging_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The months in which a keyword was suddenly used far more often than usual."""
    return topics.emerging_topics(read_table(spark, tables_dir, "paper_keywords"), read_table(spark, tables_dir, "papers_current"))


# Exact counts, from which the estimates of distinct_authors may differ by 5 %.
DISTINCT_AUTHORS_SQL = r"""
WITH names AS (SELECT DISTINCT t.name AS category, submission_year AS year,
    array_to_string(list_sort(regexp_extract_all(lower(author), '[^\s]+')), ' ') AS author
  FROM (SELECT primary_category, submission_year, unnest(authors) AS author FROM papers_current) p
  LEFT JOIN taxonomy t ON t.category_id = p.primary_category)
SELECT category, a.y AS first_year, b.y AS last_year, count(DISTINCT author) AS authors
FROM names, range(2015, 2027) a(y), range(2015, 2027) b(y)
WHERE author != '' AND year BETWEEN a.y AND b.y GROUP BY ALL
"""
