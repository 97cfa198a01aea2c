"""Snapshot and feed ingestion steps and the per-record expressions, over the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.functions import dates, flags, ids, text
from paperlake.operators import ingest, load
from paperlake.plans.common import CATEGORIES, LOAD_MONTHS, RUN_DATE, SNAPSHOT_PERIOD
from paperlake.sources import lake, seeds, snapshot
from paperlake.tables import read_table, with_row_order

FEED_WINDOW = ("202610010000", "202610312359")


def _snapshot(spark, tables_dir):
    return read_table(spark, tables_dir, "snapshot_entries")


def _feed(spark, tables_dir):
    return with_row_order(read_table(spark, tables_dir, "feed_results"))


def _lake(spark, tables_dir):
    return with_row_order(read_table(spark, tables_dir, "lake_records"))


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles and abstracts with line feeds as spaces and outer white space stripped."""
    return _snapshot(spark, tables_dir).select(
        "id", text.clean_text("title").alias("title"), text.clean_text("abstract").alias("abstract")
    )


def split_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category tokens of each snapshot entry; the first is the primary category."""
    tokens = text.category_tokens("categories")
    return _snapshot(spark, tables_dir).select(
        "id", text.primary_category(tokens).alias("primary_category"), tokens.alias("all_categories")
    )


def flatten_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display names from parsed author parts."""
    return _snapshot(spark, tables_dir).select("id", text.flatten_authors("authors_parsed").alias("authors"))


def published_from_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ISO 8601 publication time of the first version, offset kept."""
    return _snapshot(spark, tables_dir).select(
        "id",
        dates.first_created("versions").alias("created"),
        dates.published_from_versions("versions").alias("published"),
    )


def version_and_updated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of versions and the update date (publication date when missing)."""
    df = _snapshot(spark, tables_dir).withColumn("published", dates.published_from_versions("versions"))
    return df.where(F.col("published").isNotNull()).select(
        "id",
        F.size("versions").cast("bigint").alias("version"),
        F.coalesce(F.nullif(F.col("update_date"), F.lit("")), F.substring("published", 1, 10)).alias("updated"),
    )


def split_id_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed ids without their version suffix, and the version number."""
    return read_table(spark, tables_dir, "feed_results").select(
        "short_id", ids.strip_version("short_id").alias("arxiv_id"), ids.id_version("short_id").alias("version")
    )


def time_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute and month keys of each feed result's publication time."""
    return read_table(spark, tables_dir, "feed_results").select(
        "short_id",
        "published",
        dates.minute_key("published").alias("minute_key"),
        dates.month_key("published").alias("month_key"),
    )


def has_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake records flagged for a github.com link in comment or abstract."""
    return read_table(spark, tables_dir, "lake_records").select(
        "arxiv_id", "source_path", flags.has_code("comment", "abstract").alias("has_code")
    )


def is_survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake records whose title holds the whole word survey."""
    return read_table(spark, tables_dir, "lake_records").select(
        "arxiv_id", "title", flags.is_survey("title").alias("is_survey")
    )


def is_published(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Papers with a DOI or a journal reference."""
    return read_table(spark, tables_dir, "papers_current").select(
        "arxiv_id", flags.is_published("doi", "journal_ref").alias("is_published")
    )


def date_parts(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Publication and update dates and the publication year and month of lake records."""
    df = load.enrich_papers(read_table(spark, tables_dir, "lake_records"), run_date)
    return df.select("arxiv_id", "published", "date_published", "date_updated", "submission_year", "submission_month")


def enrich_papers(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Lake records with dates, year, month and the code and survey flags."""
    df = load.enrich_papers(read_table(spark, tables_dir, "lake_records"), run_date)
    return df.select(
        "source_path", "arxiv_id", "date_published", "date_updated", "submission_year", "submission_month",
        "has_code", "is_survey",
    )


def conform_schema(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Enriched lake records cast to the 16-column paper schema."""
    return load.conform_schema(load.enrich_papers(read_table(spark, tables_dir, "lake_records"), run_date))


def dedupe_latest(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """One row per paper of the lake batch: latest update, then highest version."""
    enriched = load.enrich_papers(_lake(spark, tables_dir), run_date)
    conformed = load.conform_schema(enriched, keep=("source_path", "_ordinal"))
    return load.dedupe_latest(conformed)


def snapshot_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot entries of the chosen categories and period as lake records."""
    return ingest.snapshot_normalize(_snapshot(spark, tables_dir), CATEGORIES, *SNAPSHOT_PERIOD)


def primary_category_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot entries whose first category is one of the chosen ones."""
    return ingest.primary_category_filter(_snapshot(spark, tables_dir), CATEGORIES).select(
        "id", "primary_category", "all_categories"
    )


def period_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot entries first submitted inside the chosen period."""
    return ingest.period_filter(_snapshot(spark, tables_dir), *SNAPSHOT_PERIOD).select("id", "published", "period")


def feed_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed feed results as lake records, text as landed."""
    return ingest.feed_normalize(read_table(spark, tables_dir, "feed_results"))


def feed_window_filter(spark: SparkSession, tables_dir: str, window=FEED_WINDOW) -> DataFrame:
    """Feed results of the chosen categories submitted inside the window, one per category and paper."""
    return ingest.feed_window_filter(_feed(spark, tables_dir), CATEGORIES, *window).select(
        "lake_category", "arxiv_id", "version", "minute_key", "fetched_at"
    )


def feed_earliest_n(spark: SparkSession, tables_dir: str, n: int = 50, window=FEED_WINDOW) -> DataFrame:
    """Per category, the earliest-submitted ``n`` feed results of the window."""
    rows = ingest.feed_window_filter(_feed(spark, tables_dir), CATEGORIES, *window)
    return ingest.feed_earliest_n(rows, n).select(
        "lake_category", F.col("rank").cast("int").alias("rank"), "arxiv_id", F.col("published_landed").alias("published")
    )


def union_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake records of both sources, duplicates kept."""
    snap = ingest.snapshot_normalize(_snapshot(spark, tables_dir), CATEGORIES, *SNAPSHOT_PERIOD)
    feed = ingest.feed_normalize(read_table(spark, tables_dir, "feed_results"))
    return ingest.union_sources(snap, feed)


def snapshot_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw snapshot lines parsed with the declared schema; undecodable lines skipped."""
    return snapshot.snapshot_scan(read_table(spark, tables_dir, "snapshot_lines")).select(
        "file_name", "line_no", "id", "title", "categories", "update_date", "version_count"
    )


def keyword_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct normalised keyword terms with their sorted position."""
    return seeds.keyword_vocabulary(read_table(spark, tables_dir, "vocabulary"))


def lake_partition_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake records of the chosen categories and months, keys parsed from the path."""
    return lake.lake_partition_select(read_table(spark, tables_dir, "lake_records"), CATEGORIES, *LOAD_MONTHS).select(
        "source_path", "lake_category", "lake_month", "arxiv_id", "primary_category", "version"
    )


def partition_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per lake partition."""
    keyed = lake.with_partition_keys(read_table(spark, tables_dir, "lake_records"))
    return ingest.partition_manifest(keyed)


_WS = "[\\s\\x{1c}-\\x{1f}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"
_STRIP = f"^{_WS}+|{_WS}+$"

CLEAN_TEXT_SQL = f"""
SELECT id,
  regexp_replace(replace(coalesce(title, ''), chr(10), ' '), '{_STRIP}', '', 'g') AS title,
  regexp_replace(replace(coalesce(abstract, ''), chr(10), ' '), '{_STRIP}', '', 'g') AS abstract
FROM snapshot_entries
"""

SPLIT_CATEGORIES_SQL = f"""
SELECT id, toks[1] AS primary_category, toks AS all_categories FROM (
  SELECT id, regexp_extract_all(coalesce(categories, ''), '[^\\s\\x{{1c}}-\\x{{1f}}\\x{{85}}\\x{{a0}}\\x{{2028}}\\x{{2029}}\\x{{3000}}]+') AS toks
  FROM snapshot_entries)
"""

FLATTEN_AUTHORS_SQL = f"""
SELECT id, coalesce(list_transform(authors_parsed,
  lambda p: regexp_replace(coalesce(p[1], '') || ' ' || coalesce(p[2], ''), '{_STRIP}', '', 'g')), []) AS authors
FROM snapshot_entries
"""

SPLIT_ID_VERSION_SQL = """
SELECT short_id, regexp_replace(short_id, 'v[0-9]+$', '') AS arxiv_id,
  coalesce(TRY_CAST(nullif(regexp_extract(short_id, 'v([0-9]+)$', 1), '') AS BIGINT), 1) AS version
FROM feed_results
"""

TIME_KEYS_SQL = """
SELECT short_id, published,
  CASE WHEN regexp_matches(published, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
       THEN substr(published, 1, 4) || substr(published, 6, 2) || substr(published, 9, 2)
         || substr(published, 12, 2) || substr(published, 15, 2) END AS minute_key,
  CASE WHEN regexp_matches(published, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
       THEN CAST(substr(published, 1, 4) || substr(published, 6, 2) AS INTEGER) END AS month_key
FROM feed_results
"""

HAS_CODE_SQL = """
SELECT arxiv_id, source_path,
  (regexp_matches(coalesce(comment, ''), 'github\\.com', 'i') OR regexp_matches(coalesce(abstract, ''), 'github\\.com', 'i')) AS has_code
FROM lake_records
"""

IS_SURVEY_SQL = """
SELECT arxiv_id, title,
  regexp_matches(coalesce(title, ''), '(^|[^\\pL\\pN_])survey($|[^\\pL\\pN_])', 'i') AS is_survey
FROM lake_records
"""

IS_PUBLISHED_SQL = "SELECT arxiv_id, (doi IS NOT NULL OR journal_ref IS NOT NULL) AS is_published FROM papers_current"

DATE_PUBLISHED_SQL = (
    "CASE WHEN published IS NULL OR published = '' THEN DATE '2026-11-20' "
    "ELSE TRY_CAST(substr(published, 1, 10) AS DATE) END"
)

DATE_PARTS_SQL = f"""
SELECT arxiv_id, published, dp AS date_published, TRY_CAST(substr(updated, 1, 10) AS DATE) AS date_updated,
  CAST(year(dp) AS BIGINT) AS submission_year, CAST(month(dp) AS BIGINT) AS submission_month
FROM (SELECT *, {DATE_PUBLISHED_SQL} AS dp FROM lake_records)
"""

ENRICH_PAPERS_SQL = f"""
SELECT source_path, arxiv_id, dp AS date_published, TRY_CAST(substr(updated, 1, 10) AS DATE) AS date_updated,
  CAST(year(dp) AS BIGINT) AS submission_year, CAST(month(dp) AS BIGINT) AS submission_month,
  (regexp_matches(coalesce(comment, ''), 'github\\.com', 'i') OR regexp_matches(coalesce(abstract, ''), 'github\\.com', 'i')) AS has_code,
  regexp_matches(coalesce(title, ''), '(^|[^\\pL\\pN_])survey($|[^\\pL\\pN_])', 'i') AS is_survey
FROM (SELECT *, {DATE_PUBLISHED_SQL} AS dp FROM lake_records)
"""

CONFORM_COLUMNS_SQL = f"""arxiv_id, title, abstract, authors, primary_category, all_categories, version, doi, journal_ref, comment,
  dp AS date_published, TRY_CAST(substr(updated, 1, 10) AS DATE) AS date_updated,
  CAST(year(dp) AS BIGINT) AS submission_year, CAST(month(dp) AS BIGINT) AS submission_month,
  (regexp_matches(coalesce(comment, ''), 'github\\.com', 'i') OR regexp_matches(coalesce(abstract, ''), 'github\\.com', 'i')) AS has_code,
  regexp_matches(coalesce(title, ''), '(^|[^\\pL\\pN_])survey($|[^\\pL\\pN_])', 'i') AS is_survey"""

CONFORM_SCHEMA_SQL = f"""
SELECT {CONFORM_COLUMNS_SQL}
FROM (SELECT *, {DATE_PUBLISHED_SQL} AS dp FROM lake_records) WHERE arxiv_id IS NOT NULL
"""

DEDUPE_LATEST_SQL = f"""
WITH ordered AS (SELECT row_number() OVER () AS ord, *, {DATE_PUBLISHED_SQL} AS dp FROM lake_records),
conformed AS (SELECT {CONFORM_COLUMNS_SQL}, source_path, ord FROM ordered WHERE arxiv_id IS NOT NULL)
SELECT * EXCLUDE (rn, source_path, ord) FROM (
  SELECT *, row_number() OVER (PARTITION BY arxiv_id ORDER BY date_updated DESC NULLS LAST, version DESC,
                               source_path DESC, ord DESC) AS rn
  FROM conformed) WHERE rn = 1
"""

# DuckDB form of the RFC 2822 conversion, applied to a column named ``created``.
_RFC = (
    r"^\s*(?:[A-Za-z]+,\s*)?([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})\s+"
    r"([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\s+(GMT|UT|Z|[+-](?:[01][0-9]|2[0-3])[0-5][0-9])\s*$"
)
def _g(i: int) -> str:
    return "regexp_extract(created, '" + _RFC + "', " + str(i) + ")"


_MONTH = (
    "list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower("
    + _g(2) + "))"
)
_DATE = (
    "TRY_CAST(" + _g(3) + " || '-' || lpad(CAST(" + _MONTH + " AS VARCHAR), 2, '0') || '-' || lpad("
    + _g(1) + ", 2, '0') AS DATE)"
)
_ZONE = _g(7)
PUBLISHED_SQL_EXPR = (
    "CASE WHEN regexp_matches(created, '" + _RFC + "') AND " + _DATE + " IS NOT NULL"
    " AND CAST(" + _g(4) + " AS INT) < 24 AND CAST(" + _g(5) + " AS INT) < 60"
    " AND CAST(" + _g(6) + " AS INT) < 60"
    " AND (" + _ZONE + " IN ('GMT', 'UT', 'Z') OR (CAST(substr(" + _ZONE + ", 2, 2) AS INT) < 24"
    " AND CAST(substr(" + _ZONE + ", 4, 2) AS INT) < 60))"
    " THEN strftime(" + _DATE + ", '%Y-%m-%d') || 'T' || " + _g(4) + " || ':' || " + _g(5)
    + " || ':' || " + _g(6) + " || CASE WHEN " + _ZONE + " IN ('GMT', 'UT', 'Z') THEN '+00:00' ELSE substr("
    + _ZONE + ", 1, 3) || ':' || substr(" + _ZONE + ", 4, 2) END END"
)

_SNAPSHOT_WITH_PUBLISHED = f"""
SELECT *, {PUBLISHED_SQL_EXPR} AS published FROM (
  SELECT *, CASE WHEN len(versions) > 0 THEN versions[1].created END AS created FROM snapshot_entries)
"""

PUBLISHED_FROM_VERSIONS_SQL = f"SELECT id, created, published FROM ({_SNAPSHOT_WITH_PUBLISHED})"

VERSION_AND_UPDATED_SQL = f"""
SELECT id, CAST(len(versions) AS BIGINT) AS version,
  coalesce(nullif(update_date, ''), substr(published, 1, 10)) AS updated
FROM ({_SNAPSHOT_WITH_PUBLISHED}) WHERE published IS NOT NULL
"""

_TOKENS = "regexp_extract_all(coalesce(categories, ''), '[^\\s\\x{1c}-\\x{1f}\\x{85}\\x{a0}\\x{2028}\\x{2029}\\x{3000}]+')"

PRIMARY_CATEGORY_FILTER_SQL = f"""
SELECT id, toks[1] AS primary_category, toks AS all_categories
FROM (SELECT *, {_TOKENS} AS toks FROM snapshot_entries) WHERE toks[1] IN ('cs.CV', 'cs.RO', 'cs.LG')
"""

PERIOD_FILTER_SQL = f"""
SELECT id, published, CAST(substr(published, 1, 4) AS INT) * 100 + CAST(substr(published, 6, 2) AS INT) AS period
FROM ({_SNAPSHOT_WITH_PUBLISHED})
WHERE published IS NOT NULL
  AND CAST(substr(published, 1, 4) AS INT) * 100 + CAST(substr(published, 6, 2) AS INT) BETWEEN 202201 AND 202212
"""

SNAPSHOT_NORMALIZE_SQL = f"""
SELECT id AS arxiv_id,
  regexp_replace(replace(coalesce(title, ''), chr(10), ' '), '{_STRIP}', '', 'g') AS title,
  regexp_replace(replace(coalesce(abstract, ''), chr(10), ' '), '{_STRIP}', '', 'g') AS abstract,
  coalesce(list_transform(authors_parsed,
    lambda p: regexp_replace(coalesce(p[1], '') || ' ' || coalesce(p[2], ''), '{_STRIP}', '', 'g')), []) AS authors,
  toks[1] AS primary_category, toks AS all_categories, published,
  coalesce(nullif(update_date, ''), substr(published, 1, 10)) AS updated,
  CAST(len(versions) AS BIGINT) AS version, doi, journal_ref, comments AS comment
FROM (SELECT *, {_TOKENS} AS toks FROM ({_SNAPSHOT_WITH_PUBLISHED}))
WHERE id IS NOT NULL AND toks[1] IN ('cs.CV', 'cs.RO', 'cs.LG') AND published IS NOT NULL
  AND CAST(substr(published, 1, 4) AS INT) * 100 + CAST(substr(published, 6, 2) AS INT) BETWEEN 202201 AND 202212
"""

FEED_RECORD_SQL = """regexp_replace(short_id, 'v[0-9]+$', '') AS arxiv_id, title, summary AS abstract,
  list_transform(authors, lambda a: a.name) AS authors, primary_category, categories AS all_categories,
  strftime(timezone('UTC', TRY_CAST(published AS TIMESTAMPTZ)), '%Y-%m-%dT%H:%M:%S') || '+00:00' AS published,
  substr(updated, 1, 10) AS updated,
  coalesce(TRY_CAST(nullif(regexp_extract(short_id, 'v([0-9]+)$', 1), '') AS BIGINT), 1) AS version,
  doi, journal_ref, comment"""

FEED_NORMALIZE_SQL = f"SELECT {FEED_RECORD_SQL}, query_category, fetched_at FROM feed_results"

UNION_SOURCES_SQL = f"""
SELECT 'snapshot' AS source, * FROM ({SNAPSHOT_NORMALIZE_SQL})
UNION ALL
SELECT 'feed' AS source, {FEED_RECORD_SQL} FROM feed_results
"""

MINUTE_KEY_SQL = (
    "CASE WHEN regexp_matches(published, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}') "
    "THEN substr(published, 1, 4) || substr(published, 6, 2) || substr(published, 9, 2) "
    "|| substr(published, 12, 2) || substr(published, 15, 2) END"
)

_FEED_WINDOW_ROWS = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY lake_category, arxiv_id
                               ORDER BY fetched_at DESC, version DESC, ord DESC) AS rn
  FROM (
    SELECT unnest(list_distinct(list_intersect(categories, ['cs.CV', 'cs.RO', 'cs.LG']))) AS lake_category,
      {MINUTE_KEY_SQL} AS minute_key, fetched_at, ord, published AS published_landed,
      regexp_replace(short_id, 'v[0-9]+$', '') AS arxiv_id,
      coalesce(TRY_CAST(nullif(regexp_extract(short_id, 'v([0-9]+)$', 1), '') AS BIGINT), 1) AS version
    FROM (SELECT row_number() OVER () AS ord, * FROM feed_results)
    WHERE {MINUTE_KEY_SQL} BETWEEN '202610010000' AND '202610312359'))
WHERE rn = 1
"""

FEED_WINDOW_FILTER_SQL = f"SELECT lake_category, arxiv_id, version, minute_key, fetched_at FROM ({_FEED_WINDOW_ROWS})"

FEED_EARLIEST_N_SQL = f"""
SELECT * FROM (
  SELECT lake_category, CAST(row_number() OVER (PARTITION BY lake_category
           ORDER BY TRY_CAST(published_landed AS TIMESTAMPTZ), arxiv_id) AS INT) AS rank,
         arxiv_id, published_landed AS published
  FROM ({_FEED_WINDOW_ROWS}))
WHERE rank <= 50
"""

SNAPSHOT_SCAN_SQL = f"""
SELECT file_name, line_no,
  json_extract_string(v, '$.id') AS id, json_extract_string(v, '$.title') AS title,
  json_extract_string(v, '$.categories') AS categories, json_extract_string(v, '$.update_date') AS update_date,
  CASE WHEN json_type(v, '$.versions') = 'ARRAY' THEN CAST(json_array_length(v, '$.versions') AS INT) END AS version_count
FROM (SELECT file_name, line_no, regexp_replace(value, '{_STRIP}', '', 'g') AS v FROM snapshot_lines)
WHERE starts_with(v, '{{') AND json_valid(v)
"""

KEYWORD_VOCABULARY_SQL = f"""
SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INT) AS term_index FROM (
  SELECT DISTINCT lower(regexp_replace(title, '{_STRIP}', '', 'g')) AS term FROM vocabulary WHERE title IS NOT NULL)
WHERE term <> ''
"""

LAKE_KEYS_SQL = r"""regexp_extract(source_path, '^raw/papers/(.+)/([0-9]{6})\.ndjson$', 1) AS lake_category,
  TRY_CAST(regexp_extract(source_path, '^raw/papers/(.+)/([0-9]{6})\.ndjson$', 2) AS INT) AS lake_month"""

LAKE_PARTITION_SELECT_SQL = f"""
SELECT source_path, lake_category, lake_month, arxiv_id, primary_category, version
FROM (SELECT *, {LAKE_KEYS_SQL} FROM lake_records)
WHERE lake_month BETWEEN 200001 AND 210012 AND lake_category IN ('cs.CV', 'cs.RO', 'cs.LG')
"""

PARTITION_MANIFEST_SQL = f"""
SELECT lake_category, lake_month, count(*) AS records
FROM (SELECT {LAKE_KEYS_SQL} FROM lake_records) WHERE lake_month IS NOT NULL GROUP BY 1, 2
"""
