"""Loading lake months into the partitioned paper table.

The lake arrives as a DataFrame of lake records with ``source_path`` and a
row-order column, as :func:`paperlake.sources.lake.read_lake` returns it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.operators import ingest, load
from paperlake.plans.common import CATEGORIES, LOAD_MONTHS, RUN_DATE
from paperlake.session import durable
from paperlake.sources import lake, paper_table
from paperlake.tables import ORDINAL

# Per-month merges accumulated between two checkpoints of the merged source.
MONTHS_PER_CHECKPOINT = 8
# A month with at most this many papers has its ids broadcast for the merge.
BROADCAST_MONTH_ROWS = 1_000_000


def lake_source_rows(lake_rows: DataFrame, categories, month_lo: int, month_hi: int, run_date) -> DataFrame:
    """Selected, enriched and conformed lake rows with their tie-break and month keys."""
    selected = lake.lake_partition_select(lake_rows, categories, month_lo, month_hi)
    enriched = load.enrich_papers(selected, run_date)
    return load.conform_schema(enriched, keep=("source_path", ORDINAL, "landing_seq", "lake_month"))


def merged_source(rows: DataFrame, bulk: bool = True) -> DataFrame:
    """One source row per arxiv_id for the paper-table merge.

    Bulk: one dedupe over all months (latest update wins). Per month: each
    month is deduplicated on its own, then the months are merged one at a
    time in ascending order, so an id's row from the latest month wins even
    if it is older. The per-month merges run on the source rows only, never
    on the table; the merged result is checkpointed every few months to keep
    the plan short, and it is merged into the table once.
    """
    if bulk:
        return load.dedupe_latest(rows.drop("lake_month"))
    per_month = durable(load.dedupe_latest(rows, by=("lake_month", "arxiv_id")))
    # One small aggregate gives the months in order and their sizes (a row per month).
    sizes = sorted((r[0], r[1]) for r in per_month.groupBy("lake_month").count().collect())
    acc = None
    for i, (month, n) in enumerate(sizes):
        batch = per_month.where(F.col("lake_month") == month).drop("lake_month")
        if acc is None:
            acc = batch
        else:
            ids = batch.select("arxiv_id")
            # A month proven small is broadcast, so the merged rows are not shuffled.
            ids = F.broadcast(ids) if n <= BROADCAST_MONTH_ROWS else ids
            acc = acc.join(ids, "arxiv_id", "left_anti").unionByName(batch)
        if (i + 1) % MONTHS_PER_CHECKPOINT == 0:
            acc = durable(acc)
    if acc is None:
        return per_month.drop("lake_month").limit(0)
    return acc


def load_range(
    spark: SparkSession,
    lake_rows: DataFrame,
    table_path: str,
    categories: Iterable[str] = CATEGORIES,
    month_lo: int = LOAD_MONTHS[0],
    month_hi: int = LOAD_MONTHS[1],
    run_date=RUN_DATE,
    bulk: bool = True,
    only_if_newer: bool = False,
) -> list[int]:
    """Load lake months [month_lo, month_hi] of ``categories`` into the paper table.

    A loaded row replaces the stored one whatever their dates, as the
    original loader did; ``only_if_newer`` keeps a stored row unless the
    loaded one has a later update date, or an equal one and a higher version.
    Returns the table months rewritten; a range without files changes nothing.
    """
    rows = lake_source_rows(lake_rows, list(categories), month_lo, month_hi, run_date)
    return paper_table.merge_into_paper_table(
        spark, table_path, merged_source(rows, bulk), only_if_newer=only_if_newer
    )


def load_month(
    spark: SparkSession,
    lake_rows: DataFrame,
    table_path: str,
    month: int,
    categories: Iterable[str] = CATEGORIES,
    run_date=RUN_DATE,
) -> list[int]:
    """Load the lake files of one month; no files means no change."""
    return load_range(spark, lake_rows, table_path, categories, month, month, run_date, bulk=True)


def upsert_source(lake_rows: DataFrame, run_date=RUN_DATE) -> DataFrame:
    """The deduplicated batch of every lake row, as the stand-alone upsert takes it."""
    enriched = load.enrich_papers(lake_rows, run_date)
    return load.dedupe_latest(load.conform_schema(enriched, keep=("source_path", ORDINAL)))


def revision_candidates(entries: DataFrame, feed: DataFrame, categories: Iterable[str] = CATEGORIES, run_date=RUN_DATE) -> DataFrame:
    """The newest version of every paper that either source holds, whatever its month, as paper-table rows."""
    cats = list(categories)
    listed = F.arrays_overlap("all_categories", F.array(*[F.lit(c) for c in cats]))
    both = ingest.union_sources(
        ingest.snapshot_normalize(entries, cats, 0, 999912), ingest.feed_normalize(feed).where(listed)
    )
    rows = load.conform_schema(load.enrich_papers(both, run_date), keep=("source",))
    return load.dedupe_latest(rows, tie_breaks=("source",))


def sync_revisions(spark: SparkSession, candidates: DataFrame, table_path: str) -> DataFrame:
    """Bring late arrivals and revisions into the paper table; return one row per changed paper.

    A paper is inserted if the table lacks it, and replaced by a later update
    date, or the same one with a higher version. Only changed papers are merged,
    so only their months are rewritten, and a second run changes nothing.
    """
    paper_table.finish_stopped_merges(spark, table_path)
    stored = paper_table.read_paper_table(spark, table_path).select(
        "arxiv_id", F.col("version").alias("old_version"), F.col("date_updated").alias("old_date_updated"), F.lit(True).alias("known")
    )
    # A missing date is the oldest; a struct compares its fields in turn, nulls first.
    newer = F.struct("date_updated", "version") > F.struct("old_date_updated", "old_version")
    changed = durable(candidates.join(stored, "arxiv_id", "left").where(F.col("known").isNull() | newer))
    paper_table.merge_into_paper_table(spark, table_path, changed)
    action = F.when(F.col("known"), "updated").otherwise("inserted").alias("action")
    return changed.select("arxiv_id", action, "old_version", "old_date_updated", "version", "date_updated")
