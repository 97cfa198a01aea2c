"""Upkeep of what has been loaded: gaps, repeated embedding rows and saved feed pages."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.functions import dates, ids
from paperlake.operators import ingest, quality
from paperlake.plans.common import CATEGORIES
from paperlake.session import durable, scratch_path
from paperlake.sources import embedding_store, feed_pages, lake
from paperlake.tables import read_table


def load_gap_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Papers received from each source but missing in the lake or the paper table, per category and month."""
    snapshot = ingest.snapshot_normalize(read_table(spark, tables_dir, "snapshot_entries"), CATEGORIES, 0, 999912)
    chosen = F.array(*[F.lit(c) for c in CATEGORIES])
    feed = read_table(spark, tables_dir, "feed_results").where(F.col("published").isNotNull())
    feed = feed.select(
        F.lit("feed").alias("source"),
        F.explode(F.array_intersect("categories", chosen)).alias("lake_category"),
        dates.month_key("published").alias("lake_month"),
        ids.strip_version("short_id").alias("arxiv_id"),
    )
    received = ingest.with_lake_keys(snapshot).withColumn("source", F.lit("snapshot")).select(*feed.columns).unionByName(feed)
    landed = lake.with_partition_keys(read_table(spark, tables_dir, "lake_records")).where(F.col("lake_category").isNotNull())
    return quality.load_gaps(received, landed, read_table(spark, tables_dir, "papers_current"))


def embedding_store_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compacted copies of both embedding tables; returns the keyword rows kept, with their paper's run and model."""
    new_keywords, new_embeddings = scratch_path(spark, "keywords-compacted"), scratch_path(spark, "embeddings-compacted")
    root = tables_dir.rstrip("/")
    embedding_store.write_compacted(
        spark, f"{root}/paper_keywords.parquet", f"{root}/paper_vectors.parquet", new_keywords, new_embeddings
    )
    kept = embedding_store.read_embeddings(spark, new_embeddings).select("arxiv_id", "embedded_at", "model_version")
    keywords = embedding_store.read_keywords(spark, new_keywords).select("arxiv_id", "keyword", "score", "extracted_at")
    return keywords.join(kept, "arxiv_id")


def feed_page_scan(spark: SparkSession, tables_dir: str, unreadable_path: str | None = None) -> DataFrame:
    """Results on the saved feed pages.

    The ids of unreadable pages are written to ``unreadable_path``, to be fetched
    again. Without a path they go to a scratch folder. The log names the folder.
    """
    unreadable_path = unreadable_path or scratch_path(spark, "unreadable-pages")
    pages = durable(feed_pages.parse_feed_pages(read_table(spark, tables_dir, "feed_pages")))
    pages.where(F.col("results").isNull()).select("page_id").write.parquet(unreadable_path)
    logging.getLogger(__name__).warning("ids of unreadable feed pages: %s", unreadable_path)
    return pages.select("page_id", "query_category", "fetched_at", F.inline("results")).select(
        "page_id", "position", "query_category", "fetched_at", "short_id", "title", "summary", "authors",
        "primary_category", "categories", "published", "updated", "doi", "journal_ref", "comment",
    )
