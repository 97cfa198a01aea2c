"""Corpus jobs over a folder of tables: each takes (spark, tables_dir) and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.llm import (
    collocations, decontamination, language, language_model, licenses, mixing, multi_index, packing, simhash, substrings,
    url_filter,
)
from paperlake.session import configure, ship_package
from paperlake.tables import read_table

# Host, path and verdict.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ship_package(configure(spark))
    return read_table(spark, tables_dir, name)


def fold(id_col: str, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``. 0 for a row without an id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds, F.lit(0))


def tokenizer_path() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicates of every embedding, at a cosine of 0.9."""
    return multi_index.linked_vectors(_table(spark, tables_dir, "embeddings"), threshold=0.9)


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every document, with the closest one first named."""
    found = licenses.scan_licenses(_table(spark, tables_dir, "documents"))
    best = F.array_max(F.transform("notices", lambda n: F.struct(n["dice"].alias("dice"), n["license"].alias("license"))))
    return found.select("doc_id", F.size("notices").alias("n_notices"), best["license"].alias("license"), best["dice"].alias("dice"), "notices")


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page, by rule or by its host's standing in the link graph."""
    pages = _table(spark, tables_dir, "pages")
    return url_filter.judge(pages, spark.createDataFrame(URL_RULES, "host string, path string, verdict string"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near-duplicates of every document: 4-word shingles, at most 4 differing bits."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under an n-gram model learned from six of seven folds."""
    docs = _table(spark, tables_dir, "documents")
    scores = language_model.score_texts(docs, docs.where(fold("doc_id", 7) != 2))
    return scores.select(
        "doc_id", (fold("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens, one row per piece with a checksum of its ids."""
    pieces = packing.pack(_table(spark, tables_dir, "documents"), tokenizer_path(), capacity=4096, end_id=2)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 20-word passages that occurred earlier, as a digest of its words."""
    left = substrings.remove_repeats(_table(spark, tables_dir, "documents"), window=20)
    kept = F.regexp_replace(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "), "^ | $", "")
    return left.select(F.col("row.doc_id").alias("doc_id"), "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four of five folds."""
    docs = _table(spark, tables_dir, "documents")
    network = language.train_network(docs.where(fold("doc_id", 5) != 0))
    return language.predict_languages(docs, network).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in a mix that lifts small sources."""
    mixed = mixing.mix(_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "mix.source", "mix.size", "mix.block", "mix.slot")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that belong to a passage of 10 words from the benchmark, and the items they are from."""
    docs = _table(spark, tables_dir, "documents")
    found = decontamination.remove_benchmark_passages(docs, read_table(spark, tables_dir, "benchmark"), window=10)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        F.col("row.doc_id").alias("doc_id"), "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of two or three words in each language."""
    return collocations.collocations(_table(spark, tables_dir, "documents"), max_words=3, least=10, share=50, top=2000)
