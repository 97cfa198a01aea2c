"""From raw sources to lake records: the snapshot and the landed feed.

Both sources end in the same 12-field lake record (``schemas.LAKE_RECORD``).
A snapshot record is cleaned (line breaks, author order); a feed record keeps
its text as landed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paperlake.functions import dates, ids, text
from paperlake.schemas import LAKE_FIELDS
from paperlake.tables import ORDINAL

# Categories the jobs keep unless told otherwise.
DEFAULT_CATEGORIES = ("cs.CV", "cs.RO", "cs.LG")


def primary_category_filter(entries: DataFrame, categories: Iterable[str] = DEFAULT_CATEGORIES) -> DataFrame:
    """Keep entries whose first category token is allowed, compared exactly and case-sensitively."""
    return (
        entries.withColumn("all_categories", text.category_tokens("categories"))
        .withColumn("primary_category", text.primary_category("all_categories"))
        .where(F.col("primary_category").isin(list(categories)))
    )


def period_filter(entries: DataFrame, period_lo: int, period_hi: int) -> DataFrame:
    """Keep entries whose first version date parses and lies in [lo, hi] as YYYYMM (no UTC shift)."""
    return (
        entries.withColumn("published", dates.published_from_versions("versions"))
        .withColumn("period", dates.period_of("published"))
        .where(F.col("published").isNotNull() & F.col("period").between(period_lo, period_hi))
    )


def snapshot_record_columns(given_name_first: bool = False) -> list:
    """Expressions turning a filtered snapshot entry (with ``published``) into a lake record."""
    return [
        F.col("id").alias("arxiv_id"),
        text.clean_text("title").alias("title"),
        text.clean_text("abstract").alias("abstract"),
        text.flatten_authors("authors_parsed", given_name_first).alias("authors"),
        F.col("primary_category"),
        F.col("all_categories"),
        F.col("published"),
        F.coalesce(F.nullif(F.col("update_date"), F.lit("")), F.substring("published", 1, 10)).alias("updated"),
        F.size("versions").cast("bigint").alias("version"),
        F.col("doi"),
        F.col("journal_ref"),
        F.col("comments").alias("comment"),
    ]


def snapshot_normalize(
    entries: DataFrame,
    categories: Iterable[str] = DEFAULT_CATEGORIES,
    period_lo: int = 202201,
    period_hi: int = 202212,
    given_name_first: bool = False,
) -> DataFrame:
    """Snapshot entries of allowed categories and period as 12-field lake records.

    Entries without an id are dropped. The cheap category test runs before
    the date parsing, so most rows never reach it. Author names keep the
    stored part order unless ``given_name_first``.
    """
    if "comments" not in entries.columns and "comment" in entries.columns:
        entries = entries.withColumnRenamed("comment", "comments")
    kept = primary_category_filter(entries.where(F.col("id").isNotNull()), categories)
    kept = period_filter(kept, period_lo, period_hi)
    return kept.select(*snapshot_record_columns(given_name_first))


def with_lake_keys(records: DataFrame) -> DataFrame:
    """Partition keys of a snapshot record: its primary category and the month written in ``published``."""
    return records.withColumn("lake_category", F.col("primary_category")).withColumn(
        "lake_month", dates.period_of("published")
    )


def feed_record_columns() -> list:
    """Expressions turning a landed feed result into a lake record."""
    ts = F.try_to_timestamp(F.col("published"))
    no_authors = F.array().cast("array<struct<name:string>>")
    return [
        ids.strip_version("short_id").alias("arxiv_id"),
        F.col("title"),
        F.col("summary").alias("abstract"),
        F.transform(F.coalesce(F.col("authors"), no_authors), lambda a: a["name"]).alias("authors"),
        F.col("primary_category"),
        F.col("categories").alias("all_categories"),
        dates.utc_iso_seconds(ts).alias("published"),
        F.substring("updated", 1, 10).alias("updated"),
        ids.id_version("short_id").alias("version"),
        F.col("doi"),
        F.col("journal_ref"),
        F.col("comment"),
    ]


def feed_normalize(feed: DataFrame) -> DataFrame:
    """Landed feed results as lake records; text and author names stay as landed.

    ``published`` is written as YYYY-MM-DDTHH:MM:SS+00:00 and ``updated``
    keeps its date. ``query_category``, ``fetched_at`` and a row-order column
    ride along when present.
    """
    extra = [c for c in ("query_category", "fetched_at", ORDINAL) if c in feed.columns]
    return feed.select(*feed_record_columns(), *extra)


def feed_window_filter(
    feed: DataFrame,
    categories: Iterable[str] = DEFAULT_CATEGORIES,
    window_lo: str = "000000000000",
    window_hi: str = "999999999999",
) -> DataFrame:
    """Feed results listed in a chosen category and submitted inside a minute window.

    One row per (lake_category, arxiv_id): a paper cross-listed in two chosen
    categories gives two rows, whatever its primary category. Repeated landings
    collapse to the latest ``fetched_at``, then the highest version, then the
    later landed row (``_ordinal``). The aggregate combines map-side, so a hot
    paper never lands whole in one task. Rows carry the normalised record,
    ``minute_key``, ``fetched_at`` and ``published_landed``.
    """
    cats = F.array(*[F.lit(c) for c in categories])
    rows = (
        feed.withColumn("minute_key", dates.minute_key("published"))
        .where(F.col("minute_key").between(window_lo, window_hi))
        .withColumn("lake_category", F.explode(F.array_distinct(F.array_intersect("categories", cats))))
        .select(
            "lake_category",
            "minute_key",
            "fetched_at",
            ORDINAL,
            F.col("published").alias("published_landed"),
            *feed_record_columns(),
        )
    )
    payload = [c for c in rows.columns if c not in ("lake_category", "arxiv_id")]
    latest = rows.groupBy("lake_category", "arxiv_id").agg(
        F.max_by(F.struct(*payload), F.struct("fetched_at", "version", ORDINAL)).alias("r")
    )
    return latest.select("lake_category", "arxiv_id", *[F.col(f"r.{c}").alias(c) for c in payload])


# Above this many rows per category the ranking runs without a window.
WINDOW_LIMIT_ROWS = 10_000


def feed_earliest_n(window_rows: DataFrame, n: int = 0) -> DataFrame:
    """Per lake_category, rows by published instant then arxiv_id; the first ``n`` (0 = all).

    For a small ``n``, ``row_number() <= n`` lets Spark apply a partial group
    limit before the shuffle, so each task ships at most ``n`` rows per
    category. Without a limit (or a large one) a category could be a third
    of all rows, so the ranking is distributed instead of run in one window.
    """
    instant = F.try_to_timestamp(F.col("published_landed"))
    order = [instant.asc_nulls_last(), F.col("arxiv_id").asc()]
    if n and 0 < n <= WINDOW_LIMIT_ROWS:
        w = Window.partitionBy("lake_category").orderBy(*order)
        return window_rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    from paperlake.operators.ranking import rank_in_groups

    ranked = rank_in_groups(window_rows, ["lake_category"], order)
    return ranked.where(F.col("rank") <= n) if n and n > 0 else ranked


def union_sources(snapshot_records: DataFrame, feed_records: DataFrame) -> DataFrame:
    """Lake records of both sources by column name, tagged ``source``; duplicates kept."""
    snap = snapshot_records.select(F.lit("snapshot").alias("source"), *LAKE_FIELDS)
    feed = feed_records.select(F.lit("feed").alias("source"), *LAKE_FIELDS)
    return snap.unionByName(feed)


def partition_manifest(lake: DataFrame) -> DataFrame:
    """Records per (lake_category, lake_month) of lake rows whose path parsed."""
    return (
        lake.where(F.col("lake_category").isNotNull() & F.col("lake_month").isNotNull())
        .groupBy("lake_category", "lake_month")
        .agg(F.count(F.lit(1)).alias("records"))
    )
