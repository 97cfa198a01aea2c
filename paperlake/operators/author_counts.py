"""Distinct authors for any range of years, from stored sketches instead of papers.

Authors cannot be added up: who publishes in two months would count twice. So a
HyperLogLog sketch of the names is stored per category and month. Sketches of
several months merge into the sketch of all their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.functions.text import name_key

# 2^14 registers: a standard error of 0.8 %, in at most 16 KB per category and month.
SKETCH_SIZE = 14


def monthly_sketches(fct: DataFrame) -> DataFrame:
    """(category, year, month, authors): one sketch of author names per category and month of the fact mart.

    Names are equal if they have the same words in any order and letter case.
    Null and blank names do not count. A null category is a group of its own.
    """
    named = fct.select("category", "year", "month", F.explode("authors").alias("name"))
    names = named.withColumn("name", name_key("name")).where("name != ''")
    return names.groupBy("category", "year", "month").agg(F.hll_sketch_agg("name", SKETCH_SIZE).alias("authors"))


def authors_by_range(sketches: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Estimated distinct authors per category and range of whole years within the given ones.

    Returns category, first_year, last_year and authors, for ranges with an author.
    """
    yearly = sketches.where(F.col("year").between(first_year, last_year)).groupBy("category", "year").agg(F.hll_union_agg("authors").alias("authors"))
    year = F.col("year").cast("long")
    starts = yearly.withColumn("first_year", F.explode(F.sequence(F.lit(first_year).cast("long"), year)))
    ranges = starts.withColumn("last_year", F.explode(F.sequence(year, F.lit(last_year).cast("long"))))
    merged = ranges.groupBy("category", "first_year", "last_year").agg(F.hll_union_agg("authors").alias("authors"))
    return merged.withColumn("authors", F.hll_sketch_estimate("authors").cast("double"))
