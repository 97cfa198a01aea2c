"""Derived boolean flags of a paper. None is ever null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# github.com anywhere, any letter case.
CODE_PATTERN = r"(?iu)github\.com"
# The whole word "survey", any case; neighbours must not be Unicode letters,
# digits or underscore.
SURVEY_PATTERN = r"(?iu)(?<![\p{L}\p{N}_])survey(?![\p{L}\p{N}_])"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def has_code(comment="comment", abstract="abstract") -> Column:
    """github.com in the comment or the abstract; the title is not searched."""
    return (
        F.coalesce(_c(comment), F.lit("")).rlike(CODE_PATTERN)
        | F.coalesce(_c(abstract), F.lit("")).rlike(CODE_PATTERN)
    )


def is_survey(title="title") -> Column:
    return F.coalesce(_c(title), F.lit("")).rlike(SURVEY_PATTERN)


def is_published(doi="doi", journal_ref="journal_ref") -> Column:
    """A DOI or a journal reference is present; an empty string counts."""
    return _c(doi).isNotNull() | _c(journal_ref).isNotNull()
