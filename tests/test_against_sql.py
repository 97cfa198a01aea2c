"""Each query with a DuckDB statement of its result is compared with it on the test tables."""

from __future__ import annotations

import os

import pytest

from paperlake.plans import dashboard, embedding, ingest, models, search

from .conftest import assert_matches_sql

CASES = [
    (dashboard.category_distribution, dashboard.CATEGORY_DISTRIBUTION_SQL),
    (dashboard.publication_trend, dashboard.PUBLICATION_TREND_SQL),
    (dashboard.scorecards, dashboard.SCORECARDS_SQL),
    (dashboard.code_adoption_trend, dashboard.CODE_ADOPTION_TREND_SQL),
    (dashboard.embedding_coverage, dashboard.EMBEDDING_COVERAGE_SQL),
    (dashboard.result_formatting, dashboard.RESULT_FORMATTING_SQL),
    (dashboard.keyword_paper_counts, dashboard.KEYWORD_PAPER_COUNTS_SQL),
    (dashboard.papers_with_keywords, dashboard.PAPERS_WITH_KEYWORDS_SQL),
    (dashboard.category_cross_listing, dashboard.CATEGORY_CROSS_LISTING_SQL),
    (dashboard.late_arrival_report, dashboard.LATE_ARRIVAL_REPORT_SQL),
    (dashboard.keyword_trend, dashboard.KEYWORD_TREND_SQL),
    (models.stg_papers, models.STG_PAPERS_SQL),
    (models.int_papers_categories, models.INT_PAPERS_CATEGORIES_SQL),
    (models.fct_papers, models.FCT_PAPERS_SQL),
    (models.fct_papers_embeddings, models.FCT_PAPERS_EMBEDDINGS_SQL),
    (models.materialize_models, models.MATERIALIZE_MODELS_SQL),
    (models.run_data_tests, models.RUN_DATA_TESTS_SQL),
    (models.check_not_null, models.CHECK_NOT_NULL_SQL),
    (models.check_unique, models.CHECK_UNIQUE_SQL),
    (models.partitioned_table_write, models.PARTITIONED_TABLE_WRITE_SQL),
    (ingest.clean_text, ingest.CLEAN_TEXT_SQL),
    (ingest.split_categories, ingest.SPLIT_CATEGORIES_SQL),
    (ingest.flatten_authors, ingest.FLATTEN_AUTHORS_SQL),
    (ingest.published_from_versions, ingest.PUBLISHED_FROM_VERSIONS_SQL),
    (ingest.version_and_updated, ingest.VERSION_AND_UPDATED_SQL),
    (ingest.split_id_version, ingest.SPLIT_ID_VERSION_SQL),
    (ingest.time_keys, ingest.TIME_KEYS_SQL),
    (ingest.has_code, ingest.HAS_CODE_SQL),
    (ingest.is_survey, ingest.IS_SURVEY_SQL),
    (ingest.is_published, ingest.IS_PUBLISHED_SQL),
    (ingest.date_parts, ingest.DATE_PARTS_SQL),
    (ingest.enrich_papers, ingest.ENRICH_PAPERS_SQL),
    (ingest.conform_schema, ingest.CONFORM_SCHEMA_SQL),
    (ingest.dedupe_latest, ingest.DEDUPE_LATEST_SQL),
    (ingest.snapshot_normalize, ingest.SNAPSHOT_NORMALIZE_SQL),
    (ingest.primary_category_filter, ingest.PRIMARY_CATEGORY_FILTER_SQL),
    (ingest.period_filter, ingest.PERIOD_FILTER_SQL),
    (ingest.feed_normalize, ingest.FEED_NORMALIZE_SQL),
    (ingest.feed_window_filter, ingest.FEED_WINDOW_FILTER_SQL),
    (ingest.feed_earliest_n, ingest.FEED_EARLIEST_N_SQL),
    (ingest.union_sources, ingest.UNION_SOURCES_SQL),
    (ingest.snapshot_scan, ingest.SNAPSHOT_SCAN_SQL),
    (ingest.keyword_vocabulary, ingest.KEYWORD_VOCABULARY_SQL),
    (ingest.lake_partition_select, ingest.LAKE_PARTITION_SELECT_SQL),
    (ingest.partition_manifest, ingest.PARTITION_MANIFEST_SQL),
    (search.cosine_similarity, search.COSINE_SIMILARITY_SQL),
    (search.vector_search, search.VECTOR_SEARCH_SQL),
    (search.search_hydrate, search.SEARCH_HYDRATE_SQL),
    (search.keyword_top_n, search.KEYWORD_TOP_N_SQL),
    (search.approx_vector_search, search.VECTOR_SEARCH_SQL),
    (search.text_search, search.TEXT_SEARCH_SQL),
    (search.rag_retrieval, search.RAG_RETRIEVAL_SQL),
    (embedding.keyword_and_embedding_rows, embedding.KEYWORD_AND_EMBEDDING_ROWS_SQL),
    (embedding.pending_papers, embedding.PENDING_PAPERS_SQL),
    (embedding.encoder_input, embedding.ENCODER_INPUT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_query_matches_sql(spark, data_root, scale, fn, sql):
    tables_dir = os.path.join(data_root, scale)
    assert_matches_sql(fn(spark, tables_dir), sql, tables_dir)
