"""Report each new paper and each revision once, from the saved pages of the feed.

The feed repeats its results on every fetch and for every category, and can
deliver an old version late. The state of a paper is its newest version, so a
version gives an event only if it is higher than all that landed before.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from paperlake.functions import ids
from paperlake.sources.feed_pages import parse_feed_pages

FEED_PAGE = "page_id long, query_category string, fetched_at timestamp, body string"
_EVENT = "arxiv_id string, version long, previous_version long, landed_micros long"
_STATE = "previous_version long, version long, landed_micros long"


def landed_versions(pages: DataFrame) -> DataFrame:
    """(arxiv_id, version, landed_micros) of the results on saved pages, equal ones of a page once.

    Results without an id, pages that are not well-formed and pages without a
    time of saving are left out.
    """
    found = parse_feed_pages(pages.where("fetched_at IS NOT NULL").select("fetched_at", "body"))
    short_ids = F.array_distinct(F.transform("results", lambda r: r["short_id"]))
    return (
        found.select(F.unix_micros("fetched_at").alias("landed_micros"), F.explode(short_ids).alias("short_id"))
        .where("short_id IS NOT NULL")
        .select(ids.strip_version("short_id").alias("arxiv_id"), ids.id_version("short_id").alias("version"), "landed_micros")
    )


def _new_events(key: tuple[str], landed: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Events of one paper in one batch. Only the highest version of each time is held."""
    highest: dict[int, int] = {}
    for rows in landed:
        for at, version in rows.groupby("landed_micros")["version"].max().items():
            highest[at] = max(version, highest.get(at, version))
    previous, newest, newest_at = state.get if state.exists else (None, None, None)
    events = []
    for at, version in sorted(highest.items()):
        if newest is not None and version <= newest:
            continue
        # A higher version of the same time takes the place of the last event.
        previous = previous if at == newest_at else newest
        newest, newest_at = int(version), int(at)
        events.append((key[0], newest, previous, newest_at))
    if events:
        state.update((previous, newest, newest_at))
        yield pd.DataFrame(events, columns=["arxiv_id", "version", "previous_version", "landed_micros"]).astype(
            {"previous_version": "Int64"}
        )


def revision_event_stream(
    spark: SparkSession, pages_dir: str, events_dir: str, checkpoint_dir: str, files_per_batch: int = 1000
) -> None:
    """Append the events of all page files now in ``pages_dir`` to ``events_dir`` and stop.

    Files must arrive in the order in which their pages were saved. A restart
    resumes from the checkpoint: the file sink counts each batch once. Read the
    events with :func:`read_revision_events`.
    """
    pages = (
        spark.readStream.schema(FEED_PAGE)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(pages_dir)
    )
    events = landed_versions(pages).groupBy("arxiv_id").applyInPandasWithState(
        _new_events, _EVENT, _STATE, "append", GroupStateTimeout.NoTimeout
    )
    query = (
        events.writeStream.format("parquet")
        .option("path", events_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_revision_events(spark: SparkSession, events_dir: str) -> DataFrame:
    """Events so far: arxiv_id, version, event (new or revised), previous_version, landed_at.

    Pages saved at the same time can reach the stream in different batches. Of
    a paper's versions that landed at one time only the highest is an event.
    """
    last = F.max_by(F.struct("version", "previous_version"), "version").alias("last")
    events = spark.read.schema(_EVENT).parquet(events_dir).groupBy("arxiv_id", "landed_micros").agg(last)
    return events.select(
        "arxiv_id",
        "last.version",
        F.when(F.col("last.previous_version").isNull(), "new").otherwise("revised").alias("event"),
        "last.previous_version",
        F.timestamp_micros("landed_micros").alias("landed_at"),
    )
