"""The paper table: Parquet partitioned by ``pub_month``, clustered by primary category.

``pub_month`` is year*100+month of ``date_published``. Within a month, files
are written range-partitioned and sorted on (primary_category, arxiv_id), so a
category's rows sit together and Parquet min/max statistics skip the rest; a
month holding a third of all papers is split across many tasks instead of one.

Merges rewrite only the months they touch: the months of the source rows plus
the months of the stored rows they replace. The new months are first written in
full to a folder beside the table, ``<path>-merges``. Then Spark's dynamic
partition overwrite swaps them in; a month the merge leaves without rows is
overwritten with an empty file set. The swap assumes one writer at a time and
deletes old months before it moves the new ones in, so a merge that is stopped
there leaves months missing. The next merge finds the stored rows and finishes
the swap before it starts its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.functions import dates
from paperlake.operators.load import newest_per_id
from paperlake.schemas import PAPER, PAPER_FIELDS
from paperlake.session import durable, list_files, path_exists, sized_partitions

PARTITION = "pub_month"


def with_pub_month(papers: DataFrame) -> DataFrame:
    return papers.withColumn(PARTITION, dates.pub_month("date_published"))


def _clustered(papers: DataFrame) -> DataFrame:
    keys = [PARTITION, "primary_category", "arxiv_id"]
    return papers.repartitionByRange(sized_partitions(papers), *keys).sortWithinPartitions(*keys)


def write_paper_table(papers: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write papers partitioned by month of publication, ordered by primary category within."""
    out = with_pub_month(papers.select(*PAPER_FIELDS))
    _clustered(out).write.mode(mode).partitionBy(PARTITION).parquet(path)


def read_paper_table(spark: SparkSession, path: str, date_from=None, date_to=None) -> DataFrame:
    """The paper table, optionally for an inclusive publication-date range.

    A date filter alone does not prune month folders, so the matching
    ``pub_month`` bounds are added; only those folders are listed and read.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], PAPER)
    df = spark.read.schema(_stored_schema()).parquet(path)
    if date_from is not None:
        d = dates.as_date(date_from)
        df = df.where((F.col(PARTITION) >= d.year * 100 + d.month) & (F.col("date_published") >= F.lit(d)))
    if date_to is not None:
        d = dates.as_date(date_to)
        df = df.where((F.col(PARTITION) <= d.year * 100 + d.month) & (F.col("date_published") <= F.lit(d)))
    return df.select(*PAPER_FIELDS)


def _stored_schema():
    from pyspark.sql import types as T

    return T.StructType(PAPER.fields + [T.StructField(PARTITION, T.IntegerType(), True)])


def _read_tie_state(spark: SparkSession, path: str, tie_schema):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("arxiv_id", T.StringType(), True), *tie_schema.fields])
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _next_tie_state(state: DataFrame, winners: DataFrame, tie_cols: list[str]) -> DataFrame:
    """Tie keys of every stored row that came from the batched source; those of other rows are dropped."""
    decided = winners.select("arxiv_id")
    kept = state.join(decided, "arxiv_id", "left_anti")
    fresh = winners.where(F.col("_incoming") == 1).select("arxiv_id", *tie_cols)
    earlier = winners.where(F.col("_incoming") == 0).join(state, "arxiv_id", "left_semi").select("arxiv_id", *tie_cols)
    return kept.unionByName(fresh).unionByName(earlier)


def _stage_merge(spark: SparkSession, path: str, merged: DataFrame, months: list[int], ties: DataFrame | None) -> str:
    """Write all that a merge will change beside the table; the list of months comes last and marks it complete."""
    staged = f"{path.rstrip('/')}-merges/{uuid.uuid4().hex}"
    with_pub_month(merged).write.parquet(f"{staged}/rows")
    if ties is not None:
        ties.write.parquet(f"{staged}/ties")
    spark.createDataFrame([(m,) for m in months], "month int").write.parquet(f"{staged}/months")
    return staged


def _swap_in(spark: SparkSession, path: str, staged: str, tie_state_path: str | None) -> None:
    """Replace the months of a staged merge in the table. Doing it twice gives the same table."""
    rows = spark.read.schema(_stored_schema()).parquet(f"{staged}/rows")
    (
        _clustered(rows)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION)
        .parquet(path)
    )
    months = {r[0] for r in spark.read.schema("month int").parquet(f"{staged}/months").collect()}
    empty = spark.createDataFrame([], PAPER)
    for month in sorted(months - {r[0] for r in rows.select(PARTITION).distinct().collect()}):
        empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{PARTITION}={month}")
    if tie_state_path and path_exists(spark, f"{staged}/ties"):
        spark.read.parquet(f"{staged}/ties").write.mode("overwrite").parquet(tie_state_path)


def finish_stopped_merges(spark: SparkSession, path: str, tie_state_path: str | None = None) -> int:
    """Swap in merges that were stopped after they had been staged; return how many there were.

    Their folders stay, marked as done, since another run made them.
    """
    root = f"{path.rstrip('/')}-merges"
    marks = {tuple(f.split("/")[-3:]) for f in list_files(spark, root)}
    staged = {run for run, part, name in marks if (part, name) == ("months", "_SUCCESS")}
    done = {run for run, part, name in marks if (part, name) == ("done", "_SUCCESS")}
    for run in sorted(staged - done):
        _swap_in(spark, path, f"{root}/{run}", tie_state_path)
        spark.createDataFrame([], "month int").write.parquet(f"{root}/{run}/done")
    return len(staged - done)


def _remove_own(spark: SparkSession, staged: str) -> None:
    """Remove the folder of a merge that this run staged and swapped in."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(staged)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def partition_counts(spark: SparkSession, path: str) -> DataFrame:
    """Rows per stored month."""
    df = spark.read.schema(_stored_schema()).parquet(path)
    return df.groupBy(PARTITION).agg(F.count(F.lit(1)).alias("papers"))


def merge_into_paper_table(
    spark: SparkSession,
    path: str,
    source: DataFrame,
    only_if_newer: bool = False,
    ties: tuple[str, ...] = (),
    tie_state_path: str | None = None,
) -> list[int]:
    """Upsert ``source`` (one row per arxiv_id) into the table at ``path``; return the months rewritten.

    A matched row is replaced (only by a newer row with ``only_if_newer``),
    a new id is inserted, nothing else changes. Each paper stays in exactly
    one month: when its publication month changes, the old month is
    rewritten without it.

    Rows without a usable publication date have no month to go to. They are
    set aside in a Parquet folder beside the table, named ``<path>-undated``.

    For newer-only merges fed in batches, ``ties`` names tie-break columns of
    the source and ``tie_state_path`` a small keyed table remembering them
    for rows already merged, so equal (date_updated, version) rows resolve
    the same way however the source was batched.
    """
    tie_cols = list(ties) if (only_if_newer and tie_state_path) else []
    src = durable(with_pub_month(source.select(*PAPER_FIELDS, *tie_cols)))
    undated = src.where(F.col(PARTITION).isNull())
    if not undated.isEmpty():
        undated.select(*PAPER_FIELDS).write.mode("append").parquet(f"{path.rstrip('/')}-undated")
        src = src.where(F.col(PARTITION).isNotNull())
    if not path_exists(spark, path):
        write_paper_table(src, path, mode="overwrite")
        return sorted(r[0] for r in src.select(PARTITION).distinct().collect())
    finish_stopped_merges(spark, path, tie_state_path)

    stored = spark.read.schema(_stored_schema()).parquet(path)
    src_ids = src.select("arxiv_id")
    replaced = stored.select("arxiv_id", PARTITION).join(src_ids, "arxiv_id", "left_semi").select(PARTITION)
    months = sorted(r[0] for r in replaced.union(src.select(PARTITION)).distinct().collect())
    if not months:
        return []

    affected = stored.where(F.col(PARTITION).isin(months)).select(*PAPER_FIELDS)
    ties_now = None
    if tie_cols:
        state = _read_tie_state(spark, tie_state_path, src.select(*tie_cols).schema)
        keyed = affected.join(state, "arxiv_id", "left")
        winners = durable(newest_per_id(keyed, src.select(*PAPER_FIELDS, *tie_cols), tuple(tie_cols)))
        ties_now = _next_tie_state(state, winners, tie_cols)
        merged = winners.select(*PAPER_FIELDS)
    elif only_if_newer:
        merged = newest_per_id(affected, src.select(*PAPER_FIELDS)).select(*PAPER_FIELDS)
    else:
        merged = affected.join(src_ids, "arxiv_id", "left_anti").unionByName(src.select(*PAPER_FIELDS))

    staged = _stage_merge(spark, path, merged, months, ties_now)
    _swap_in(spark, path, staged, tie_state_path)
    _remove_own(spark, staged)
    return months
