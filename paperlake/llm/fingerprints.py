"""Document fingerprints: a Merkle tree over the paragraphs and sections of a text.

A section is what stands between line feeds. Its paragraphs are sentences; a
very long one is cut after every ``PARAGRAPH_CHARS`` characters. Paragraphs are
hashed, sections hash their paragraphs, and the root hashes the sections. Equal
roots mean equal texts. Where roots differ, the branches that differ show which
parts were edited. Everything here is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PARAGRAPH_CHARS = 60
# Hex digits of a paragraph's hash that a fingerprint keeps.
DIGITS = 8


def _paragraphs(section: Column) -> Column:
    """The section cut after sentence ends and long stretches; nothing is left out."""
    return F.regexp_extract_all(section, F.lit(rf"[^.!?]{{0,{PARAGRAPH_CHARS}}}[.!?]+|[^.!?]{{1,{PARAGRAPH_CHARS}}}"), F.lit(0))


def fingerprint(text: Column) -> Column:
    """The tree as a string: the root's SHA-256, a colon, then the sections separated by ``/``.

    A section lists the first digits of each of its paragraphs' hashes. Equal
    texts have equal fingerprints. A null text counts as empty.
    """
    sections = F.split(F.coalesce(text, F.lit("")), "\n", -1)
    hashes = F.transform(sections, lambda s: F.transform(_paragraphs(s), lambda p: F.sha2(p, 256)))
    root = F.sha2(F.array_join(F.transform(hashes, lambda s: F.sha2(F.array_join(s, ""), 256)), ""), 256)
    short = F.transform(hashes, lambda s: F.array_join(F.transform(s, lambda h: F.substring(h, 1, DIGITS)), ""))
    return F.concat(root, F.lit(":"), F.array_join(short, "/"))


def _sections(print_: Column) -> Column:
    return F.split(F.substring_index(print_, ":", -1), "/", -1)


def _leaves(print_: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.substring_index(print_, ":", -1), F.lit(f"[0-9a-f]{{{DIGITS}}}"), F.lit(0)))


def likeness(a: Column, b: Column) -> Column:
    """Share of paragraphs that two fingerprints have in common, 0 to 1 (Dice coefficient)."""
    both = F.size(_leaves(a)) + F.size(_leaves(b))
    shared = 2.0 * F.size(F.array_intersect(_leaves(a), _leaves(b))) / both
    return F.when(a == b, 1.0).when(both == 0, 0.0).otherwise(shared)


def changed_sections(a: Column, b: Column) -> Column:
    """Numbers (from 0) of the sections of ``a`` that ``b`` doesn't have; empty if the roots are equal."""
    marked = F.transform(_sections(a), lambda s, i: F.when(~F.array_contains(_sections(b), s), i))
    return F.when(a == b, F.array().cast("array<int>")).otherwise(F.array_compact(marked))
