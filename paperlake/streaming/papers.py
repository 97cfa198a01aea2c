"""Upsert a stream of lake records into the paper table, newer rows only."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from paperlake.operators import load
from paperlake.plans.common import CATEGORIES, LOAD_MONTHS, RUN_DATE
from paperlake.plans.load import lake_source_rows
from paperlake.schemas import LAKE_LANDED
from paperlake.sources import paper_table


TIES = ("source_path", "landing_seq")


def upsert_lake_batch(
    spark: SparkSession,
    batch: DataFrame,
    table_path: str,
    state_path: str,
    categories,
    month_lo: int,
    month_hi: int,
    run_date,
) -> None:
    """Select, shape and deduplicate one batch, then merge it newer-only into the paper table.

    A stored row is replaced only by a later date_updated, or an equal one
    and a higher version, so replaying a batch changes nothing. Among
    streamed rows equal on both, the greater source path and then the later
    landing wins, in whichever batches they arrive: the tie keys of merged
    rows are kept in a small state table at ``state_path``.
    """
    rows = lake_source_rows(batch, categories, month_lo, month_hi, run_date).drop("lake_month")
    source = load.dedupe_latest(rows, tie_breaks=TIES, keep_ties=True)
    paper_table.merge_into_paper_table(
        spark, table_path, source, only_if_newer=True, ties=TIES, tie_state_path=state_path
    )


def lake_stream_upsert(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint_dir: str,
    categories: Iterable[str] = CATEGORIES,
    month_lo: int = LOAD_MONTHS[0],
    month_hi: int = LOAD_MONTHS[1],
    run_date=RUN_DATE,
    files_per_batch: int = 1,
) -> None:
    """Process every lake-record file now in ``source_dir`` and stop; a restart resumes from the checkpoint.

    Files are read with the declared lake-record schema plus ``source_path``
    and a ``landing_seq`` row-order column.
    """
    cats = list(categories)
    state_path = f"{checkpoint_dir.rstrip('/')}-tie-state"
    stream = spark.readStream.schema(LAKE_LANDED).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    query = (
        stream.writeStream.foreachBatch(
            lambda df, _epoch: upsert_lake_batch(spark, df, table_path, state_path, cats, month_lo, month_hi, run_date)
        )
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception():
        raise query.exception()
