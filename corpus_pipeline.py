"""Raw documents to packed training sequences, as a chain of stages.

Every stage takes (spark, docs, tables_dir), works on all that its predecessor
kept and returns a DataFrame. ``run`` writes each stage's result as Parquet and
hands what it reads back to the next one, so a stage that fails can be repeated
without those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.llm import language, mixing, packing, simhash, substrings
from paperlake.llm.queries import tokenizer_path
from paperlake.session import configure, scratch_path, ship_package
from paperlake.tables import read_table

# Mean probability below which no language is recognised.
MIN_LANGUAGE_SCORE = 0.3


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no recognisable language: texts without a letter, or with a very low score."""
    ship_package(configure(spark))
    network = language.train_network(docs)
    found = language.predict_languages(docs, network).where(
        (F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    )
    return docs.join(found.select("doc_id"), "doc_id", "left_semi")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates, the one with the smallest id."""
    ship_package(configure(spark))
    copies = simhash.near_duplicates(docs, shingle_words=4, max_bits=4).where("doc_id != component_id")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 20 words or more that an earlier document, or the same one, already has.

    A document of which no word is left goes.
    """
    ship_package(configure(spark))
    left = substrings.remove_repeats(docs, window=20).where("n_removed = 0 OR n_removed < n_words")
    return left.select("row.*", "text").withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give every document its slot in an order that interleaves the sources by target weight."""
    ship_package(configure(spark))
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 4,096, numbered in the order of the mix.

    The order comes from the slots, not from how the rows are stored.
    """
    ship_package(configure(spark))
    return packing.pack(mixing.in_mix_order(docs), tokenizer_path(), capacity=4096, end_id=2)


STAGES = [
    ("language ID", identify_language),
    ("SimHash near-dedup", drop_near_duplicates),
    ("substring dedup", remove_repeated_passages),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
