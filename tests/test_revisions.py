"""Revision events: equal to a plain walk through the pages, for any batches and after restarts."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from paperlake.streaming import revisions

T0 = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)


def page(*short_ids):
    """A feed page made up for the test."""
    entries = "".join(f"<entry><id>http://example.org/abs/{s}</id></entry>" for s in short_ids)
    return f'<feed xmlns="http://www.w3.org/2005/Atom">{entries}</feed>'


def run(spark, folder, pages, cuts):
    """Deliver (hour, body) pages in batches that end at ``cuts``, restarting the stream for each."""
    start = 0
    for cut in [*cuts, len(pages)]:
        rows = [(i, "cs.CV", T0 + dt.timedelta(hours=h), body) for i, (h, body) in enumerate(pages[start:cut], start)]
        spark.createDataFrame(rows, revisions.FEED_PAGE).coalesce(1).write.mode("append").parquet(f"{folder}/pages")
        revisions.revision_event_stream(spark, f"{folder}/pages", f"{folder}/events", f"{folder}/checkpoint")
        start = cut
    found = revisions.read_revision_events(spark, f"{folder}/events").collect()
    return sorted((r.arxiv_id, r.version, r.event, r.previous_version, round((r.landed_at.astimezone(dt.timezone.utc) - T0).total_seconds() / 3600)) for r in found)


PAGES = [
    (0, page("a/1v1", "b3v3", "c")),
    (0, page("a/1v1")),
    (1, page("a/1v2", "b3v2")),
    (1, "<feed><entry>"),
    (1, page("a/1v4", "a/1v4")),
    (2, page("a/1v3", "b3v3")),
    (3, page("a/1v5", "c")),
]
EVENTS = [
    ("a/1", 1, "new", None, 0),
    ("a/1", 4, "revised", 1, 1),
    ("a/1", 5, "revised", 4, 3),
    ("b3", 3, "new", None, 0),
    ("c", 1, "new", None, 0),
]


@pytest.mark.parametrize("cuts", [[], [1, 3, 4], [4]])
def test_each_version_is_reported_once_for_any_batches(spark, scratch, cuts):
    assert run(spark, scratch, PAGES, cuts) == EVENTS


def test_events_equal_a_plain_walk(spark, scratch):
    rng = random.Random(7)
    landed = [(i // 3, [(f"p{rng.randrange(6)}", rng.randrange(1, 9)) for _ in range(4)]) for i in range(30)]
    expected, newest = [], {}
    for hour in range(10):
        here = {}
        for h, results in landed:
            for paper, version in results if h == hour else []:
                here[paper] = max(version, here.get(paper, 0))
        for paper, version in here.items():
            if version > newest.get(paper, 0):
                expected.append((paper, version, "revised" if paper in newest else "new", newest.get(paper), hour))
                newest[paper] = version
    pages = [(h, page(*[f"{p}v{v}" for p, v in results])) for h, results in landed]
    assert run(spark, scratch, pages, [7, 20]) == sorted(expected)
