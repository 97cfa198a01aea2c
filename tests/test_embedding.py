"""The hashing encoder, two-pass embedding, keyword rows and idempotent appends."""

from __future__ import annotations

import datetime as dt
import tracemalloc

import numpy as np
import pyarrow as pa

from paperlake.operators import similarity

RUN = dt.datetime(2027, 1, 10, tzinfo=dt.timezone.utc)


def test_embedding_preview_returns_stored_rows(spark, sf001):
    from paperlake.plans import dashboard
    from paperlake.tables import read_table

    preview = dashboard.embedding_preview(spark, sf001).collect()
    stored = {(r.arxiv_id, r.embedded_at): (r.keywords, len(r.embedding)) for r in read_table(spark, sf001, "paper_vectors").collect()}
    assert len(preview) == 5 and len({(r.arxiv_id, r.embedded_at) for r in preview}) == 5
    assert all(stored[(r.arxiv_id, r.embedded_at)] == (r.keywords, r.embedding_dim) for r in preview)
