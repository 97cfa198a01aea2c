"""Search by words: an inverted index with BM25 scores, in blocks that a search can skip.

A block is a run of papers. For each word the index holds one row per block in
which it occurs: the papers with their weights, and the highest of these weights.
The sum of the highest weights of a query's words is the most that a paper in the
block can score. A search scores the most promising blocks first. After that it
opens only blocks that can still beat the worst of the papers found, so the result
is that of scoring everything.

Each block is scored where its rows meet, for all queries that open it, and only
the best papers of each query leave it. So a search moves the index and a bounded
number of rows per query, not one row for every paper that shares a common word
with a query. Blocks grow once there are MAX_BLOCKS of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paperlake.functions.text import words
from paperlake.operators.similarity import slices
from paperlake.session import broadcast_if_small, durable

# Papers of a block at least, and about how many blocks there are at most.
BLOCK_PAPERS, MAX_BLOCKS = 64, 1024
# Blocks of each query that are scored before any is skipped.
FIRST_BLOCKS = 4
# How fast repeated occurrences count less, and how much longer texts count less.
SATURATION, LENGTH_SHARE = 1.2, 0.75
# Decimal places of a score; sums of the same weights in another order agree to these.
PLACES = 12

# Stands for "any paper", so that papers without an indexed word are counted too.
_ANY = ""


def query_words(queries: DataFrame) -> DataFrame:
    """(query_id, word): the distinct words of each ``query_text``."""
    return queries.select("query_id", F.explode(F.array_distinct(words("query_text"))).alias("word"))


def build_index(papers: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Index of title and abstract: word, block, top, postings (paper, arxiv_id, weight).

    Every row of ``papers`` is a paper of its own; a null title or abstract is
    empty. With ``only``, a table with a column ``word``, other words are left
    out; the weights stay the same. The result can be stored and searched again.
    """
    text = F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("abstract", F.lit("")))
    found = papers.select("arxiv_id", F.monotonically_increasing_id().alias("paper"), words(text).alias("words")).select(
        "arxiv_id", "paper", F.size("words").alias("length"), F.explode(F.concat(F.array(F.lit(_ANY)), "words")).alias("word")
    )
    if only is not None:
        kept = only.select("word").union(papers.sparkSession.createDataFrame([(_ANY,)], "word string")).distinct()
        found = found.join(broadcast_if_small(kept), "word", "left_semi")
    counts = durable(found.groupBy("word", "paper", "arxiv_id", "length").agg(F.count("*").alias("uses")))
    papers_in_all, mean_length = counts.where(F.col("word") == _ANY).agg(F.count("*"), F.avg("length")).first()

    used = counts.where(F.col("word") != _ANY)
    rarity = used.groupBy("word").agg(F.count("*").alias("n")).select(
        "word", F.log(1 + (papers_in_all - F.col("n") + 0.5) / (F.col("n") + 0.5)).alias("rarity")
    )
    block_papers = max(BLOCK_PAPERS, -(-papers_in_all // MAX_BLOCKS))
    length = 1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(mean_length or 1.0)
    weight = F.col("rarity") * (SATURATION + 1) * F.col("uses") / (F.col("uses") + SATURATION * length)
    return (
        used.join(broadcast_if_small(rarity), "word")
        .select("word", F.floor(F.col("paper") / block_papers).alias("block"), F.struct("paper", "arxiv_id", weight.alias("weight")).alias("posting"))
        .groupBy("word", "block")
        .agg(F.max("posting.weight").alias("top"), F.collect_list("posting").alias("postings"))
    )


def _best(scores: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "arxiv_id", "paper")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _best_columns(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``k`` highest positive scores of each row; of equal ones the first."""
    k = min(k, scores.shape[1])
    worst = np.partition(scores, -k, axis=1)[:, -k, None]
    above, equal = scores > worst, scores == worst
    return np.nonzero((above | equal & (equal.cumsum(1) <= k - above.sum(1, keepdims=True))) & (scores >= 0))


def _score_block(k: int):
    """The ``k`` best papers of a block for each query that opens it."""

    def run(rows: pa.Table, asked: pa.Table) -> pa.Table:
        postings = rows["postings"].combine_chunks()
        ends = np.cumsum(postings.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
        paper, name, weight = (pc.struct_field(postings.flatten(), c) for c in ("paper", "arxiv_id", "weight"))
        _, first, column = np.unique(paper, return_index=True, return_inverse=True)
        papers = pa.table({"arxiv_id": name, "paper": paper}).take(first)
        order = pc.sort_indices(papers, [("arxiv_id", "ascending"), ("paper", "ascending")], null_placement="at_start").to_numpy()
        papers, column, weight = papers.take(order), np.argsort(order)[column], weight.to_numpy()

        words = asked["words"].combine_chunks()
        query = np.repeat(np.arange(len(words)), words.value_lengths().to_numpy(zero_copy_only=False))
        row = pc.index_in(words.flatten(), rows["word"].combine_chunks()).fill_null(-1).to_numpy()
        found = []
        for low, high in slices(len(words), len(papers)):
            scores = np.zeros((high - low, len(papers)))
            here = np.flatnonzero((row >= 0) & (query >= low) & (query < high))
            here = here[row[here].argsort(kind="stable")]
            held, start = np.unique(row[here], return_index=True)
            for word, queries in zip(held, np.split(query[here] - low, start[1:])):
                at = slice(ends[word - 1] if word else 0, ends[word])
                scores[queries[:, None], column[at]] += weight[at]
            scores = np.where(scores > 0, np.round(scores, PLACES), -1)
            query_row, place = _best_columns(scores, k)
            best = papers.take(place).append_column("score", pa.array(scores[query_row, place]))
            found.append(best.add_column(0, "query_id", asked["query_id"].take(query_row + low)))
        return pa.concat_tables(found).select(["query_id", "paper", "arxiv_id", "score"])

    def run_both(rows: pa.Table, asked: pa.Table) -> pa.Table:
        if rows.num_rows and asked.num_rows:
            return run(rows, asked)
        return pa.table({"query_id": pa.array([], asked.schema.field("query_id").type), "paper": pa.array([], pa.int64()),
                         "arxiv_id": pa.array([], pa.string()), "score": pa.array([], pa.float64())})

    return run_both


def _scores(index: DataFrame, terms: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    """Scores of papers with a query word in the given (query_id, block), the ``k`` best of each."""
    asked = blocks.select("query_id", F.col("block").alias("opened")).join(terms.groupBy("query_id").agg(F.collect_list("word").alias("words")), "query_id")
    schema = f"query_id {terms.schema['query_id'].dataType.simpleString()}, paper long, arxiv_id string, score double"
    rows = index.select("word", "block", "postings").groupBy("block")
    return rows.cogroup(asked.groupBy("opened")).applyInArrow(_score_block(k), schema)


def promising_blocks(bounds: DataFrame, found: DataFrame, k: int) -> DataFrame:
    """The blocks of ``bounds`` (query_id, block, bound) that can still hold one of the ``k`` best papers."""
    worst = found.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("worst"))
    # The margin covers sums that were added up in another order.
    return bounds.join(worst, "query_id", "left").where("worst IS NULL OR bound >= worst - 1e-9").drop("worst")


def search(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best papers of each query that hold one of its words: query_id, rank, arxiv_id, score.

    Ties go to the smaller id. Letter case, punctuation, word order and repeated
    words of a query do not matter; a query without words finds nothing.
    """
    terms = durable(query_words(queries))
    bounds = durable(
        index.select("word", "block", "top").join(broadcast_if_small(terms), "word").groupBy("query_id", "block").agg(F.sum("top").alias("bound"))
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("bound"), "block")
    first = bounds.withColumn("place", F.row_number().over(order)).where(F.col("place") <= FIRST_BLOCKS)
    first = durable(first.select("query_id", "block"))
    found = durable(_best(_scores(index, terms, first, k), k).drop("rank"))
    others = promising_blocks(bounds, found, k).join(first, ["query_id", "block"], "left_anti")
    return _best(found.unionByName(_scores(index, terms, others, k)), k).select("query_id", "rank", "arxiv_id", "score")


def fuse_ranks(by_words: DataFrame, by_vector: DataFrame, papers: DataFrame, k: int = 10, offset: int = 60) -> DataFrame:
    """The ``k`` best papers of each query over two result lists (query_id, rank, arxiv_id), with their text.

    A paper scores 1 / (offset + rank) in each list, with its better rank where
    a list names it twice. Papers that ``papers`` lacks are left out and the
    others keep their ranks. ``word_rank`` and ``vector_rank`` are null where a
    list lacks the paper.
    """
    keys = ["query_id", "arxiv_id"]
    ranks = by_words.groupBy(*keys).agg(F.min("rank").alias("word_rank")).join(
        by_vector.groupBy(*keys).agg(F.min("rank").alias("vector_rank")), keys, "full"
    )
    text = F.concat(F.coalesce("title", F.lit("")), F.lit("\n"), F.coalesce("abstract", F.lit("")))
    named = broadcast_if_small(durable(ranks))
    texts = papers.select("arxiv_id", text.alias("text")).join(named, "arxiv_id").groupBy(*keys, "word_rank", "vector_rank").agg(F.min("text").alias("text"))
    share = [F.coalesce(1 / (offset + F.col(c)), F.lit(0.0)) for c in ("word_rank", "vector_rank")]
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "arxiv_id")
    best = texts.withColumn("score", share[0] + share[1]).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("query_id", "rank", "arxiv_id", "score", "word_rank", "vector_rank", "text")
