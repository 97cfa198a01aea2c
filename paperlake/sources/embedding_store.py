"""The two append-only embedding tables: keywords and embeddings (Parquet folders).

A run's rows are stamped with one UTC time. Keyword rows are written first,
skipping papers that already have keyword rows; embedding rows are written
last, skipping (arxiv_id, embedded_at) pairs already stored. A retry of the
same run after a stop between the two writes therefore leaves both tables as
one clean run would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.schemas import PAPER_EMBEDDINGS, PAPER_KEYWORDS
from paperlake.session import durable, path_exists


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``, or no rows if nothing is there yet."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def read_keywords(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, PAPER_KEYWORDS)


def read_embeddings(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, PAPER_EMBEDDINGS)


def append_run(
    spark: SparkSession,
    keyword_rows: DataFrame,
    embedding_rows: DataFrame,
    keyword_path: str,
    embedding_path: str,
    run_ts,
) -> None:
    """Append one run, stamped ``run_ts``: keyword rows first, embedding rows last, no duplicates."""
    stamp = F.lit(run_ts).cast("timestamp")
    stored_kw = read_keywords(spark, keyword_path)
    stored_emb = read_embeddings(spark, embedding_path)
    kw = keyword_rows.withColumn("extracted_at", stamp).select(*PAPER_KEYWORDS.fieldNames())
    kw = durable(kw.join(stored_kw.select("arxiv_id").distinct(), "arxiv_id", "left_anti"))
    kw.write.mode("append").parquet(keyword_path)
    emb = embedding_rows.withColumn("embedded_at", stamp).select(*PAPER_EMBEDDINGS.fieldNames())
    emb = durable(emb.join(stored_emb.select("arxiv_id", "embedded_at"), ["arxiv_id", "embedded_at"], "left_anti"))
    emb.write.mode("append").parquet(embedding_path)


def replace_tables(keyword_rows: DataFrame, embedding_rows: DataFrame, keyword_path: str, embedding_path: str, run_ts) -> None:
    """A backfill: both tables replaced by one run's rows."""
    stamp = F.lit(run_ts).cast("timestamp")
    keyword_rows.withColumn("extracted_at", stamp).select(*PAPER_KEYWORDS.fieldNames()).write.mode("overwrite").parquet(keyword_path)
    embedding_rows.withColumn("embedded_at", stamp).select(*PAPER_EMBEDDINGS.fieldNames()).write.mode("overwrite").parquet(embedding_path)


def compact(embedding_rows: DataFrame, keyword_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables without the rows that retries and backfills left behind: (embeddings, keywords).

    Of each paper the latest embedding row stays. Of each of its keywords one
    keyword row stays: that of the same run, else the latest. Rows stay whole.
    """
    whole = F.struct(*embedding_rows.columns)
    newest = F.struct("embedded_at", "model_version", "keywords")
    embeddings = embedding_rows.groupBy("arxiv_id").agg(F.max_by(whole, newest).alias("r")).select("r.*")
    wanted = embeddings.select("arxiv_id", "embedded_at", F.explode(F.array_distinct("keywords")).alias("keyword"))
    best = F.struct(F.col("extracted_at") == F.col("embedded_at"), "extracted_at", "score")
    keywords = (
        keyword_rows.join(wanted, ["arxiv_id", "keyword"])
        .groupBy("arxiv_id", "keyword")
        .agg(F.max_by(F.struct(*keyword_rows.columns), best).alias("r"))
        .select("r.*")
    )
    return embeddings, keywords


def write_compacted(spark: SparkSession, keyword_path: str, embedding_path: str, new_keyword_path: str, new_embedding_path: str) -> None:
    """Write compacted copies of both tables to new folders.

    The old tables stay as they are until readers have moved over, so a run
    that is stopped loses no vector.
    """
    embeddings, _ = compact(read_embeddings(spark, embedding_path), read_keywords(spark, keyword_path))
    embeddings.write.parquet(new_embedding_path)
    _, keywords = compact(spark.read.schema(PAPER_EMBEDDINGS).parquet(new_embedding_path), read_keywords(spark, keyword_path))
    keywords.write.parquet(new_keyword_path)
