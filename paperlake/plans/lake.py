"""Lake jobs: landing the snapshot and the feed, the daily refresh and the backfill."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.functions import dates
from paperlake.operators import ingest
from paperlake.plans import load as load_jobs
from paperlake.plans.common import CATEGORIES, RUN_DATE, SNAPSHOT_PERIOD
from paperlake.plans.models import materialize
from paperlake.session import durable
from paperlake.sources import lake, paper_table


def snapshot_to_lake(
    spark: SparkSession,
    entries: DataFrame,
    lake_root: str,
    categories: Iterable[str] = CATEGORIES,
    period: tuple[int, int] = SNAPSHOT_PERIOD,
    force: bool = False,
) -> DataFrame:
    """Land snapshot records in (primary category, month) partitions; skip existing ones unless forced.

    Existing partitions come from a listing of the lake, so a re-run after a
    stop writes only the partitions still missing. Returns the records written.
    """
    new = ingest.with_lake_keys(ingest.snapshot_normalize(entries, list(categories), *period))
    existing = lake.existing_partitions(spark, lake_root)
    return lake.lake_write_missing(new, existing, lake_root, force)


def land_missing_partitions(
    spark: SparkSession,
    entries: DataFrame,
    lake_root: str,
    categories: Iterable[str] = CATEGORIES,
    period: tuple[int, int] = SNAPSHOT_PERIOD,
    force: bool = False,
) -> DataFrame:
    """Write the snapshot's missing partitions (all when forced); report each partition's action."""
    new = durable(ingest.with_lake_keys(ingest.snapshot_normalize(entries, list(categories), *period)))
    existing = lake.existing_partitions(spark, lake_root)
    report = durable(lake.partition_actions(new, existing, force))
    lake.lake_write_missing(new, existing, lake_root, force)
    return report


def feed_window_records(feed: DataFrame, categories: Iterable[str], window_lo: str, window_hi: str) -> DataFrame:
    """Feed records of the window, one per (queried category, paper), keyed by the window's start month."""
    rows = ingest.feed_window_filter(feed, list(categories), window_lo, window_hi)
    return rows.withColumn("lake_month", F.lit(int(window_lo[:6])))


def feed_to_lake(
    spark: SparkSession,
    feed: DataFrame,
    lake_root: str,
    categories: Iterable[str] = CATEGORIES,
    window_lo: str = "202610010000",
    window_hi: str = "202610312359",
    force: bool = True,
    max_results: int = 0,
) -> DataFrame:
    """Land one submission window in the lake, one file per queried category, named for the start month.

    Forced, each partition with results is replaced whole; a category without
    results writes nothing and keeps its old partition. Unforced, existing
    partitions are skipped. ``max_results`` lands only so many papers per
    category, the earliest submitted; 0 lands all. Returns the records written.
    """
    records = feed_window_records(feed, categories, window_lo, window_hi)
    if max_results:
        records = ingest.feed_earliest_n(records, max_results).drop("rank")
    existing = lake.existing_partitions(spark, lake_root)
    return lake.lake_write_missing(records, existing, lake_root, force)


def month_window(run_date) -> tuple[str, str]:
    """The daily window: the first of the run date's month at 00:00 to the run date at 23:59."""
    d = dates.as_date(run_date)
    return d.replace(day=1).strftime("%Y%m%d") + "0000", d.strftime("%Y%m%d") + "2359"


def month_to_date_refresh(
    spark: SparkSession,
    feed: DataFrame,
    lake_root: str,
    table_path: str,
    taxonomy: DataFrame,
    marts_root: str,
    run_date=dt.date(2026, 10, 20),
    categories: Iterable[str] = CATEGORIES,
) -> DataFrame:
    """Daily job: land the month so far (forced), load that lake month, rebuild the models.

    Running the same day twice gives the same state: the lake partitions are
    replaced, and the load is an upsert of the same rows. Returns the paper table.
    """
    lo, hi = month_window(run_date)
    feed_to_lake(spark, feed, lake_root, categories, lo, hi, force=True)
    month = int(lo[:6])
    landed = lake.read_lake(spark, lake_root, categories, month, month)
    load_jobs.load_month(spark, landed, table_path, month, categories, run_date)
    papers = paper_table.read_paper_table(spark, table_path)
    materialize(spark, papers, taxonomy, marts_root)
    return paper_table.read_paper_table(spark, table_path)


def snapshot_backfill(
    spark: SparkSession,
    entries: DataFrame,
    lake_root: str,
    table_path: str,
    taxonomy: DataFrame,
    marts_root: str,
    categories: Iterable[str] = CATEGORIES,
    period: tuple[int, int] = SNAPSHOT_PERIOD,
    bulk: bool = True,
    force: bool = False,
    run_date=RUN_DATE,
) -> DataFrame:
    """Historical backfill: snapshot to lake, the period's lake months to the paper table, then the models.

    Every step is idempotent (missing partitions only, then an upsert), so a
    second run, or a run restarted after any step, gives the same table.
    """
    snapshot_to_lake(spark, entries, lake_root, categories, period, force)
    lake_rows = lake.read_lake(spark, lake_root, categories, *period)
    load_jobs.load_range(spark, lake_rows, table_path, categories, period[0], period[1], run_date, bulk)
    papers = paper_table.read_paper_table(spark, table_path)
    materialize(spark, papers, taxonomy, marts_root)
    return paper_table.read_paper_table(spark, table_path)


def lake_write_partitions(spark: SparkSession, records: DataFrame, lake_root: str) -> DataFrame:
    """Write records to their partitions whole and read the lake back."""
    lake.lake_write(records, lake_root, replace=True)
    return lake.read_lake(spark, lake_root)
