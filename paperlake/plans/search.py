"""Vector scoring and search over the stored embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.operators import knn_graph, similarity, text_index
from paperlake.session import durable
from paperlake.tables import read_table


def cosine_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Similarity of every search query vector to every stored embedding."""
    return similarity.cosine_similarity(
        read_table(spark, tables_dir, "search_queries"), read_table(spark, tables_dir, "paper_vectors")
    )


def vector_search(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Exact top-10 stored embeddings by cosine distance for each query vector."""
    return similarity.vector_search(
        read_table(spark, tables_dir, "search_queries"), read_table(spark, tables_dir, "paper_vectors"), k
    )


def search_hydrate(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top-10 hits per query vector with paper metadata and abstract."""
    hits = vector_search(spark, tables_dir, k)
    return similarity.search_hydrate(hits, read_table(spark, tables_dir, "papers_current"))


def keyword_top_n(spark: SparkSession, tables_dir: str, n: int = 8) -> DataFrame:
    """The 8 most similar query vectors of each stored embedding, queries standing in for terms."""
    return similarity.keyword_top_n(
        read_table(spark, tables_dir, "paper_vectors"),
        read_table(spark, tables_dir, "search_queries").select("query_id", "embedding"),
        "query_id",
        n,
    )


_NORMED = """
q AS (SELECT query_id, embedding AS qe, sqrt(list_sum(list_transform(embedding, lambda x: x * x))) AS qn
      FROM search_queries),
v AS (SELECT arxiv_id, embedded_at, embedding AS ve, sqrt(list_sum(list_transform(embedding, lambda x: x * x))) AS vn
      FROM paper_vectors),
pairs AS (SELECT query_id, arxiv_id, embedded_at,
                 coalesce(list_dot_product(qe, ve) / ((qn + 1e-10) * (vn + 1e-10)), 0) AS similarity
          FROM q, v)
"""

COSINE_SIMILARITY_SQL = f"WITH {_NORMED} SELECT * FROM pairs"

VECTOR_SEARCH_SQL = f"""
WITH {_NORMED}
SELECT query_id, rank, arxiv_id, embedded_at, distance FROM (
  SELECT query_id, arxiv_id, embedded_at, 1 - similarity AS distance,
         CAST(row_number() OVER (PARTITION BY query_id ORDER BY 1 - similarity, arxiv_id, embedded_at) AS INT) AS rank
  FROM pairs) WHERE rank <= 10
"""

SEARCH_HYDRATE_SQL = f"""
SELECT h.query_id, h.rank, h.arxiv_id, p.title, array_to_string(p.authors, ', ') AS authors,
  make_timestamptz(year(p.date_published), month(p.date_published), day(p.date_published), 0, 0, 0.0, 'UTC') AS date_published,
  p.primary_category, p.abstract, round(1 - h.distance, 4) AS similarity
FROM ({VECTOR_SEARCH_SQL}) h JOIN papers_current p USING (arxiv_id)
"""

KEYWORD_TOP_N_SQL = f"""
WITH {_NORMED}
SELECT arxiv_id, embedded_at, rank, query_id, score FROM (
  SELECT arxiv_id, embedded_at, query_id, similarity AS score,
         CAST(row_number() OVER (PARTITION BY arxiv_id, embedded_at
                                 ORDER BY round(similarity, 9) DESC, query_id) AS INT) AS rank
  FROM pairs) WHERE rank <= 8
"""


def approx_vector_search(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top-10 stored embeddings per query vector through an IVF index with a recall guard."""
    from paperlake.operators import ann

    return ann.approx_vector_search(
        read_table(spark, tables_dir, "search_queries"), read_table(spark, tables_dir, "paper_vectors"), k
    )


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic clusters of the stored embeddings."""
    from paperlake.operators import clustering

    return clustering.embedding_clusters(read_table(spark, tables_dir, "paper_vectors"))


def related_papers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The 10 most similar other papers of every embedded paper."""
    return knn_graph.related_papers(read_table(spark, tables_dir, "paper_vectors"), k)


def text_search(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The 10 papers that match each query text best by their words, for names, acronyms and rare terms."""
    queries = read_table(spark, tables_dir, "search_queries")
    index = text_index.build_index(read_table(spark, tables_dir, "papers_current"), only=text_index.query_words(queries))
    return text_index.search(durable(index), queries, k)


def rag_retrieval(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The 10 papers, with their text, that a language model should answer each question from.

    They come from a search by words and one by vectors, merged by rank.
    """
    queries = read_table(spark, tables_dir, "search_queries").where(F.exists("embedding", lambda x: x != 0))
    by_vector = similarity.vector_search(queries, read_table(spark, tables_dir, "paper_vectors"), k)
    return text_index.fuse_ranks(text_search(spark, tables_dir, k), by_vector, read_table(spark, tables_dir, "papers_current"), k)


TEXT_SEARCH_SQL = r"""
WITH docs AS (SELECT row_number() OVER () AS doc, arxiv_id,
    regexp_extract_all(coalesce(title, '') || ' ' || coalesce(abstract, ''), '[\p{L}\p{Nd}]+') AS words FROM papers_current),
counts AS (SELECT doc, arxiv_id, len(words) AS l, lower(w) AS word, count(*) AS f
           FROM (SELECT doc, arxiv_id, words, unnest(words) AS w FROM docs) GROUP BY ALL),
rarity AS (SELECT word, count(*) AS n FROM counts GROUP BY word),
total AS (SELECT count(*) AS docs, avg(len(words)) AS a FROM docs),
terms AS (SELECT DISTINCT query_id, lower(w) AS word
          FROM (SELECT query_id, unnest(regexp_extract_all(query_text, '[\p{L}\p{Nd}]+')) AS w FROM search_queries)),
scores AS (SELECT query_id, doc, arxiv_id,
             round(sum(ln(1 + (docs - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * l / a))), 12) AS score
           FROM terms JOIN counts USING (word) JOIN rarity USING (word), total GROUP BY ALL)
SELECT query_id, rank, arxiv_id, score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, arxiv_id) AS INT) AS rank FROM scores)
WHERE rank <= 10
"""

RAG_RETRIEVAL_SQL = f"""
WITH by_word AS (SELECT query_id, arxiv_id, min(rank) AS word_rank FROM ({TEXT_SEARCH_SQL}) GROUP BY ALL),
by_vector AS (SELECT query_id, arxiv_id, min(rank) AS vector_rank FROM ({VECTOR_SEARCH_SQL})
              WHERE query_id IN (SELECT query_id FROM search_queries WHERE len(list_filter(embedding, lambda x: x != 0)) > 0)
              GROUP BY ALL),
texts AS (SELECT arxiv_id, min(coalesce(title, '') || chr(10) || coalesce(abstract, '')) AS text FROM papers_current GROUP BY ALL),
scores AS (SELECT query_id, arxiv_id, word_rank, vector_rank, text,
             coalesce(1 / (60 + word_rank), 0) + coalesce(1 / (60 + vector_rank), 0) AS score
           FROM by_word FULL JOIN by_vector USING (query_id, arxiv_id) JOIN texts USING (arxiv_id))
SELECT query_id, rank, arxiv_id, score, word_rank, vector_rank, text FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, arxiv_id) AS INT) AS rank FROM scores)
WHERE rank <= 10
"""
