"""Shared defaults of the jobs."""

from __future__ import annotations

import datetime as dt

from paperlake.operators.ingest import DEFAULT_CATEGORIES

CATEGORIES = DEFAULT_CATEGORIES
SNAPSHOT_PERIOD = (202201, 202212)
LOAD_MONTHS = (200001, 210012)
RUN_DATE = dt.date(2026, 11, 20)
