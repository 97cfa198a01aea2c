"""Saved pages of the paper feed: Atom XML files with one ``entry`` per paper."""

from __future__ import annotations

from xml.etree.ElementTree import Element, ParseError, fromstring

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.tables import ORDINAL

_TERM = "struct<_term: string>"
ENTRY = (
    "id string, title string, summary string, author array<struct<name: string>>, "
    f"primary_category {_TERM}, category array<{_TERM}>, published string, updated string, "
    "doi string, journal_ref string, comment string"
)


def read_feed_pages(spark: SparkSession, path: str, query_category: str | None = None) -> DataFrame:
    """Entries of all feed pages under ``path`` as landed feed results.

    The short id is what follows ``/abs/`` in the entry's id. White space in
    titles is collapsed, as they are wrapped in the pages. ``query_category`` is
    the category that the pages were fetched for, and ``fetched_at`` is the time
    at which a page was saved. A page that isn't well-formed fails the job.
    """
    entries = (
        spark.read.schema(ENTRY)
        .option("rowTag", "entry")
        .option("ignoreNamespace", "true")
        .option("ignoreSurroundingSpaces", "true")
        .option("mode", "FAILFAST")
        .xml(path)
    )
    return entries.select(
        F.regexp_replace("id", "^.*/abs/", "").alias("short_id"),
        F.regexp_replace("title", r"\s+", " ").alias("title"),
        "summary",
        F.col("author").alias("authors"),
        F.col("primary_category._term").alias("primary_category"),
        F.col("category._term").alias("categories"),
        "published",
        "updated",
        "doi",
        "journal_ref",
        "comment",
        F.lit(query_category).cast("string").alias("query_category"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.monotonically_increasing_id().alias(ORDINAL),
    )


_RESULT = (
    "position int, short_id string, title string, summary string, authors array<string>, primary_category string, "
    "categories array<string>, published string, updated string, doi string, journal_ref string, comment string"
)
_TEXTS = ("title", "summary", "published", "updated", "doi", "journal_ref", "comment")


def _trimmed(value: str | None) -> str | None:
    return (value or "").strip(" \t\r\n") or None


def _children(element: Element, name: str) -> list[Element]:
    return [child for child in element if child.tag.rpartition("}")[2] == name]


def _text(element: Element, name: str) -> str | None:
    found = _children(element, name)
    return _trimmed("".join(found[0].itertext())) if found else None


def page_results(body: str | None) -> list[dict] | None:
    """The results on one page in order; None if the page is not well-formed XML.

    Entries whose id has no ``/abs/`` are error notices. They are left out but
    count towards the positions.
    """
    try:
        page = fromstring(body or "")
    except (ParseError, UnicodeError):
        return None
    results = []
    for position, entry in enumerate(_children(page, "entry"), 1):
        _, mark, short_id = (_text(entry, "id") or "").partition("/abs/")
        if mark:
            terms = [_trimmed(c.get("term")) for c in _children(entry, "category")]
            primary = [_trimmed(c.get("term")) for c in _children(entry, "primary_category")]
            results.append(
                {name: _text(entry, name) for name in _TEXTS}
                | {"position": position, "short_id": _trimmed(short_id), "categories": terms}
                | {"primary_category": primary[0] if primary else None}
                | {"authors": [_text(a, "name") for a in _children(entry, "author")]}
            )
    return results


def parse_feed_pages(pages: DataFrame, body_col: str = "body") -> DataFrame:
    """Saved pages with their ``results``, an array that is null where a page is not well-formed.

    Unlike :func:`read_feed_pages`, a broken page does not stop the job. One
    broken place voids a whole page, so each is parsed as one document.
    """

    @F.pandas_udf(f"array<struct<{_RESULT}>>")
    def parse(bodies: pd.Series) -> pd.Series:
        return bodies.map(page_results)

    return pages.withColumn("results", parse(body_col)).drop(body_col)
