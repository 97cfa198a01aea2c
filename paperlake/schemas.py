"""Declared schemas of every dataset the jobs read or write."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()


def _f(name, dtype):
    return T.StructField(name, dtype, True)


# Raw snapshot JSON object, field names as written in the snapshot file.
SNAPSHOT_JSON = T.StructType([
    _f("id", S),
    _f("submitter", S),
    _f("authors", S),
    _f("authors_parsed", T.ArrayType(T.ArrayType(S))),
    _f("title", S),
    _f("abstract", S),
    _f("categories", S),
    _f("comments", S),
    _f("journal-ref", S),
    _f("doi", S),
    _f("report-no", S),
    _f("license", S),
    _f("versions", T.ArrayType(T.StructType([_f("version", S), _f("created", S)]))),
    _f("update_date", S),
])

FEED_RESULT = T.StructType([
    _f("short_id", S),
    _f("title", S),
    _f("summary", S),
    _f("authors", T.ArrayType(T.StructType([_f("name", S)]))),
    _f("primary_category", S),
    _f("categories", T.ArrayType(S)),
    _f("published", S),
    _f("updated", S),
    _f("doi", S),
    _f("journal_ref", S),
    _f("comment", S),
])

# The 12-field lake record shared by both sources.
LAKE_RECORD = T.StructType([
    _f("arxiv_id", S),
    _f("title", S),
    _f("abstract", S),
    _f("authors", T.ArrayType(S)),
    _f("primary_category", S),
    _f("all_categories", T.ArrayType(S)),
    _f("published", S),
    _f("updated", S),
    _f("version", L),
    _f("doi", S),
    _f("journal_ref", S),
    _f("comment", S),
])
LAKE_FIELDS = [f.name for f in LAKE_RECORD.fields]

# The 16-column paper table.
PAPER = T.StructType([
    _f("arxiv_id", S),
    _f("title", S),
    _f("abstract", S),
    _f("authors", T.ArrayType(S)),
    _f("primary_category", S),
    _f("all_categories", T.ArrayType(S)),
    _f("version", L),
    _f("doi", S),
    _f("journal_ref", S),
    _f("comment", S),
    _f("date_published", T.DateType()),
    _f("date_updated", T.DateType()),
    _f("submission_year", L),
    _f("submission_month", L),
    _f("has_code", T.BooleanType()),
    _f("is_survey", T.BooleanType()),
])
PAPER_FIELDS = [f.name for f in PAPER.fields]

TAXONOMY = T.StructType([
    _f("category_id", S),
    _f("group", S),
    _f("name", S),
    _f("description", S),
])

PAPER_KEYWORDS = T.StructType([
    _f("arxiv_id", S),
    _f("keyword", S),
    _f("score", T.DoubleType()),
    _f("extracted_at", T.TimestampType()),
])

PAPER_EMBEDDINGS = T.StructType([
    _f("arxiv_id", S),
    _f("keywords", T.ArrayType(S)),
    _f("embedding", T.ArrayType(T.DoubleType())),
    _f("model_version", S),
    _f("embedded_at", T.TimestampType()),
])

# Landed feed results as a stream delivers them, with the landing order.
FEED_LANDED = T.StructType(
    FEED_RESULT.fields
    + [_f("query_category", S), _f("fetched_at", T.TimestampType()), _f("landing_seq", L)]
)

# Lake records as a stream delivers them, with their file and landing order.
LAKE_LANDED = T.StructType(LAKE_RECORD.fields + [_f("source_path", S), _f("landing_seq", L)])

# Rows of the encoder-input mart a stream of new papers delivers.
MART_TEXT = T.StructType([_f("arxiv_id", S), _f("title", S), _f("abstract", S)])
