"""Papers submitted twice under two ids, found by the words of their titles.

An exact set-similarity join. Two titles that share four fifths of their words
also share one of their rarest words, the first fifth and one more. So only
those are join keys, together with the number of words. Common words are keys
only for titles that have no rarer ones. Equal titles are compared once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.functions.text import name_key, words
from paperlake.session import broadcast_if_small, durable


def _rarest_first(titles: DataFrame) -> DataFrame:
    """(title, words): the distinct words of each title, the rarest first, ties in order of the word."""
    each = titles.select("title", F.explode(F.split("title", " ")).alias("word"))
    spread = durable(each.groupBy("word").agg(F.count("*").alias("titles")))
    ranked = each.join(broadcast_if_small(spread), "word").groupBy("title").agg(F.array_sort(F.collect_list(F.struct("titles", "word"))).alias("ranked"))
    return ranked.select("title", F.col("ranked.word").alias("words"))


def similar_titles(titles: DataFrame) -> DataFrame:
    """All pairs of different ``title`` with a similarity of 0.8 or more: title, other, similarity.

    A title is its distinct words, sorted and joined by spaces; rows are distinct.
    Each pair comes once. Similarity is the number of common words divided by
    the number in either title.
    """
    size = F.size("words")
    sets = durable(_rarest_first(titles).withColumn("size", size).withColumn("keys", F.slice("words", F.lit(1), F.floor(size / 5).cast("int") + 1)))
    short = sets.select("title", "words", "keys", "size", F.explode("keys").alias("key"))
    fewest = F.ceil(F.col("size") * 4 / 5).cast("int")
    long = sets.select(
        F.col("title").alias("other"), F.col("words").alias("other_words"), F.col("keys").alias("other_keys"), F.col("size").alias("other_size"),
        F.explode("keys").alias("key"), F.sequence(fewest, F.col("size")).alias("sizes"),
    ).withColumn("size", F.explode("sizes")).drop("sizes")
    common = F.size(F.array_intersect("words", "other_words"))
    return (
        short.join(long, ["key", "size"])
        .where("size < other_size OR title < other")
        # Of several common keys, the first one gives the pair.
        .where(F.get(F.array_intersect("keys", "other_keys"), 0) == F.col("key"))
        .withColumn("common", common)
        .where("9 * common >= 4 * (size + other_size)")
        .select("title", "other", (F.col("common") / (F.col("size") + F.col("other_size") - F.col("common"))).alias("similarity"))
    )


def duplicate_submissions(papers: DataFrame) -> DataFrame:
    """Pairs of papers whose titles have a similarity of 0.8 or more: arxiv_id, other_id, similarity, shared_authors.

    ``arxiv_id`` is the smaller id. Letter case, punctuation, word order and
    repeated words do not matter, and titles without words match nothing.
    ``shared_authors`` counts the names in both author lists, with their words in
    any order. Of rows that repeat an id, the first by title and authors counts.
    """
    once = papers.where("arxiv_id IS NOT NULL").groupBy("arxiv_id").agg(F.min(F.struct("title", "authors")).alias("paper"))
    names = F.filter(F.array_distinct(F.transform("paper.authors", lambda n: name_key(F.coalesce(n, F.lit(""))))), lambda n: n != "")
    named = durable(
        once.select("arxiv_id", F.array_join(F.array_sort(F.array_distinct(words("paper.title"))), " ").alias("title"), names.alias("names")).where("title != ''")
    )
    titles = named.groupBy("title").agg(F.count("*").alias("papers"))
    repeated = titles.where("papers > 1").select("title", F.col("title").alias("other"), F.lit(1.0).alias("similarity"))
    pairs = similar_titles(titles.select("title")).union(repeated)

    other = named.select(F.col("title").alias("other"), F.struct(F.col("arxiv_id"), F.col("names")).alias("b"))
    found = pairs.join(named.select("title", F.struct("arxiv_id", "names").alias("a")), "title").join(other, "other")
    shared = F.coalesce(F.size(F.array_intersect("a.names", "b.names")), F.lit(0))
    return found.where("title != other OR a.arxiv_id < b.arxiv_id").select(
        F.least("a.arxiv_id", "b.arxiv_id").alias("arxiv_id"), F.greatest("a.arxiv_id", "b.arxiv_id").alias("other_id"),
        "similarity", F.greatest(shared, F.lit(0)).cast("long").alias("shared_authors"),
    )
