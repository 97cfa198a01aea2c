"""Embedding jobs: encode, tag with keywords, append, and search by free text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.functions import dates
from paperlake.operators import embedding, models, search_quality, similarity
from paperlake.session import durable
from paperlake.sources import embedding_store, seeds
from paperlake.sources.bucketed_table import BucketedTable
from paperlake.tables import read_table


def default_encoder():
    return embedding.HashingEncoder()


def encode_texts(spark: SparkSession, tables_dir: str, encoder=None) -> DataFrame:
    """Pass-1 vectors (title, separator, abstract) of every paper."""
    return embedding.encode_texts(read_table(spark, tables_dir, "papers_current"), encoder or default_encoder())


def vocabulary_vectors(spark: SparkSession, vocabulary: DataFrame, encoder) -> DataFrame:
    return embedding.encode_vocabulary(seeds.keyword_vocabulary(vocabulary), encoder)


def encode_vocabulary(spark: SparkSession, tables_dir: str, encoder=None) -> DataFrame:
    """The vector of every candidate keyword term, encoded once."""
    return vocabulary_vectors(spark, read_table(spark, tables_dir, "vocabulary"), encoder or default_encoder())


def two_pass_embed(spark: SparkSession, tables_dir: str, encoder=None, top_n: int = 8) -> DataFrame:
    """Two-pass vectors and the 8 nearest vocabulary terms of every paper."""
    encoder = encoder or default_encoder()
    terms = durable(vocabulary_vectors(spark, read_table(spark, tables_dir, "vocabulary"), encoder))
    return embedding.two_pass_embed(read_table(spark, tables_dir, "papers_current"), terms, encoder, top_n)


def keyword_and_embedding_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored per-paper results reshaped into ranked keyword rows with their scores."""
    return embedding.ranked_keywords(
        read_table(spark, tables_dir, "paper_vectors"), read_table(spark, tables_dir, "paper_keywords")
    )


def pending_papers(spark: SparkSession, tables_dir: str, backfill: bool = False) -> DataFrame:
    """Papers with no stored embedding yet."""
    mart = read_table(spark, tables_dir, "papers_current").select("arxiv_id", "title", "abstract")
    return embedding.pending_papers(mart, read_table(spark, tables_dir, "paper_vectors"), backfill)


def encoder_input(spark: SparkSession, tables_dir: str, sep: str = "[SEP]") -> DataFrame:
    """Pass-1 and pass-2 encoder texts of every paper."""
    return embedding.encoder_input(
        read_table(spark, tables_dir, "papers_current"), read_table(spark, tables_dir, "paper_vectors"), sep
    )


def embed_papers(
    spark: SparkSession,
    mart: DataFrame,
    vocabulary: DataFrame,
    keyword_path: str,
    embedding_path: str,
    encoder=None,
    run_ts=None,
    backfill: bool = False,
    top_n: int = 8,
) -> DataFrame:
    """Embed pending papers of the encoder-input mart and append their rows.

    Pending means no embedding row for the id. The two-pass results are
    checkpointed once, so inference runs once although both tables are
    written from them. A backfill embeds every paper and replaces both
    tables. Returns the embedding table afterwards.
    """
    encoder = encoder or default_encoder()
    run_ts = dates.as_utc_timestamp(run_ts or dt.datetime.now(dt.timezone.utc))
    stored = embedding_store.read_embeddings(spark, embedding_path)
    pending = embedding.pending_papers(mart.select("arxiv_id", "title", "abstract"), stored, backfill)
    terms = durable(vocabulary_vectors(spark, vocabulary, encoder))
    results = durable(embedding.two_pass_embed(pending, terms, encoder, top_n))
    kw = embedding.keyword_rows(results, run_ts)
    emb = embedding.embedding_rows(results, run_ts)
    if backfill:
        embedding_store.replace_tables(kw, emb, keyword_path, embedding_path, run_ts)
    else:
        embedding_store.append_run(spark, kw, emb, keyword_path, embedding_path, run_ts)
    return embedding_store.read_embeddings(spark, embedding_path)


def refresh_embeddings(
    papers: DataFrame, vocabulary: DataFrame, keywords: BucketedTable, embeddings: BucketedTable, encoder, run_ts, top_n: int = 8
) -> DataFrame:
    """Embed papers again that were revised since, or whose stored vector another model made.

    A paper's newest embedding row decides. The new rows, stamped ``run_ts``,
    replace all its rows in both tables; no other row changes. The embedding
    table is replaced last, so a run that was stopped before finds the same papers
    again. Papers never embedded are left alone. Returns one row per paper
    embedded again, with the reasons.
    """
    stored = embeddings.read().groupBy("arxiv_id").agg(F.max(F.struct("embedded_at", "model_version")).alias("old"))
    dated = papers.join(stored, "arxiv_id").select(
        "arxiv_id", "title", "abstract", F.col("old.embedded_at").alias("old_embedded_at"),
        (~F.col("old.model_version").eqNullSafe(encoder.model_version)).alias("other_model"),
        F.coalesce(F.col("date_updated") > F.to_date("old.embedded_at"), F.lit(False)).alias("revised"),
    )
    stale = durable(dated.where("other_model OR revised"))
    terms = durable(vocabulary_vectors(papers.sparkSession, vocabulary, encoder))
    results = durable(embedding.two_pass_embed(stale, terms, encoder, top_n))
    keywords.replace(stale, embedding.keyword_rows(results, run_ts))
    embeddings.replace(stale, embedding.embedding_rows(results, run_ts))
    reasons = stale.select("arxiv_id", "old_embedded_at", "other_model", "revised")
    return reasons.join(results.select("arxiv_id", "keywords", "embedding"), "arxiv_id")


def semantic_search_quality(spark: SparkSession, tables_dir: str, encoder=None, k: int = 10, top_n: int = 8) -> DataFrame:
    """How often a search for a paper's title finds that paper among the first 10 results."""
    encoder = encoder or default_encoder()
    papers = read_table(spark, tables_dir, "papers_current").select("arxiv_id", "title", "abstract")
    terms = durable(vocabulary_vectors(spark, read_table(spark, tables_dir, "vocabulary"), encoder))
    vectors = durable(embedding.two_pass_embed(papers, terms, encoder, top_n).select("arxiv_id", "embedding"))
    titled = papers.where(F.col("title").rlike(r"(?U)\S")).select("arxiv_id", "title")
    return search_quality.own_paper_found(embedding.encode_column(titled, "title", "embedding", encoder), vectors, k)


def semantic_search(spark: SparkSession, tables_dir: str, encoder=None, k: int = 10, top_n: int = 8) -> DataFrame:
    """The 10 papers most similar to each free-text query, with metadata.

    Queries are encoded in one pass with the paper encoder. The searched
    store is the stored embeddings of that encoder's model version, plus
    two-pass embeddings of the mart's papers not yet embedded by it. Hits are
    ranked exactly and hydrated after the top-k with the fact mart's
    metadata and the abstract.
    """
    encoder = encoder or default_encoder()
    papers = read_table(spark, tables_dir, "papers_current")
    taxonomy = read_table(spark, tables_dir, "taxonomy")
    built = models.build_models(papers, taxonomy)
    stored = read_table(spark, tables_dir, "paper_vectors").where(F.col("model_version") == encoder.model_version)
    mart = built["fct_papers_embeddings"]
    pending = embedding.pending_papers(mart.select("arxiv_id", "title", "abstract"), stored)
    terms = durable(vocabulary_vectors(spark, read_table(spark, tables_dir, "vocabulary"), encoder))
    fresh = embedding.two_pass_embed(pending, terms, encoder, top_n).select(
        "arxiv_id", F.lit(0).cast("timestamp").alias("embedded_at"), "embedding"
    )
    store = durable(stored.select("arxiv_id", "embedded_at", "embedding").unionByName(fresh))
    queries = read_table(spark, tables_dir, "search_queries").select(
        "query_id", F.coalesce("query_text", F.lit("")).alias("query_text")
    )
    qvec = durable(embedding.encode_column(queries, "query_text", "embedding", encoder))
    hits = similarity.vector_search(qvec.select("query_id", "embedding"), store, k)
    hydrated = similarity.search_hydrate(hits, papers)
    names = built["fct_papers"].select("arxiv_id", "category")
    return hydrated.join(names, "arxiv_id", "left").join(qvec.select("query_id", "query_text"), "query_id")


PENDING_PAPERS_SQL = """
SELECT arxiv_id, title, abstract FROM papers_current
WHERE arxiv_id NOT IN (SELECT arxiv_id FROM paper_vectors)
"""

ENCODER_INPUT_SQL = """
WITH latest AS (SELECT arxiv_id, arg_max(keywords, embedded_at) AS keywords FROM paper_vectors GROUP BY arxiv_id)
SELECT p.arxiv_id, coalesce(p.title, '') || '[SEP]' || coalesce(p.abstract, '') AS pass1_text,
  CASE WHEN l.keywords IS NOT NULL
       THEN coalesce(p.title, '') || '[SEP]' || coalesce(p.abstract, '') || '[SEP]' || array_to_string(l.keywords, ' ')
  END AS pass2_text
FROM papers_current p LEFT JOIN latest l USING (arxiv_id)
"""

KEYWORD_AND_EMBEDDING_ROWS_SQL = """
SELECT e.arxiv_id, e.embedded_at, CAST(e.pos AS INT) AS rank, e.keyword, k.score
FROM (SELECT arxiv_id, embedded_at, unnest(keywords) AS keyword, unnest(range(1, len(keywords) + 1)) AS pos
      FROM paper_vectors) e
LEFT JOIN paper_keywords k ON k.arxiv_id = e.arxiv_id AND k.keyword = e.keyword AND k.extracted_at = e.embedded_at
"""
