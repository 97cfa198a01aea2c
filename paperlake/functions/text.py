"""Text clean-up expressions: white space, categories and author names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() sees it: Unicode White_Space plus the
# information separators U+001C to U+001F.
WS = r"[\s\x1c-\x1f]"
_STRIP = rf"(?U)\A{WS}+|{WS}+\z"
_TOKEN = rf"(?U)[^\s\x1c-\x1f]+"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col) -> Column:
    """Remove leading and trailing Unicode white space; inner runs stay."""
    return F.regexp_replace(_c(col), _STRIP, "")


def clean_text(col) -> Column:
    """Each line feed becomes one space, then outer white space is stripped; null becomes ''."""
    return strip_ws(F.replace(F.coalesce(_c(col), F.lit("")), F.lit("\n"), F.lit(" ")))


def category_tokens(col) -> Column:
    """Tokens of a category string split at runs of white space; null or blank gives []."""
    return F.regexp_extract_all(F.coalesce(_c(col), F.lit("")), F.lit(_TOKEN), 0)


def primary_category(tokens) -> Column:
    """First token of a category array, null for an empty array."""
    return F.get(_c(tokens), 0)


def flatten_authors(col, given_name_first: bool = False) -> Column:
    """[last, first, suffix] parts to display names: first two parts joined by a space.

    By default parts are used in stored order, so [Doe, Jane, Jr] gives
    "Doe Jane"; ``given_name_first`` gives "Jane Doe". The suffix is dropped,
    missing parts count as empty and a null list gives an empty array.
    """
    parts = F.coalesce(_c(col), F.array().cast("array<array<string>>"))
    a, b = (1, 0) if given_name_first else (0, 1)
    return F.transform(
        parts,
        lambda p: strip_ws(
            F.concat(F.coalesce(F.get(p, a), F.lit("")), F.lit(" "), F.coalesce(F.get(p, b), F.lit("")))
        ),
    )


def join_authors(col) -> Column:
    """Authors joined by a comma and a space for display."""
    return F.array_join(_c(col), ", ")


def words(col) -> Column:
    """The unbroken runs of letters and decimal digits in a text, in lower case and in order; null for null."""
    return F.transform(F.regexp_extract_all(col, F.lit(r"([\p{L}\p{Nd}]+)"), 1), F.lower)


def name_key(name) -> Column:
    """A name's words in lower case and sorted, so that word order and letter case don't matter; blank names give ''."""
    parts = F.regexp_extract_all(F.lower(_c(name)), F.lit(rf"({_TOKEN})"), 1)
    return F.array_join(F.array_sort(parts), " ")
