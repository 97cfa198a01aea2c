"""Embed papers as they reach the encoder-input mart, one append per micro-batch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from paperlake.operators import embedding
from paperlake.schemas import MART_TEXT
from paperlake.session import durable
from paperlake.sources import embedding_store


def embed_batch(
    spark: SparkSession,
    batch: DataFrame,
    term_vectors: DataFrame,
    keyword_path: str,
    embedding_path: str,
    encoder,
    run_ts: dt.datetime,
    top_n: int = 8,
) -> None:
    """Embed the batch's pending papers and append their rows, stamped ``run_ts``.

    Papers already embedded are skipped, and the append skips rows already
    stored, so a replayed batch adds nothing.
    """
    stored = embedding_store.read_embeddings(spark, embedding_path)
    pending = embedding.pending_papers(batch.select("arxiv_id", "title", "abstract").dropDuplicates(["arxiv_id"]), stored)
    results = durable(embedding.two_pass_embed(pending, term_vectors, encoder, top_n))
    embedding_store.append_run(
        spark,
        embedding.keyword_rows(results, run_ts),
        embedding.embedding_rows(results, run_ts),
        keyword_path,
        embedding_path,
        run_ts,
    )


def incremental_embedding_stream(
    spark: SparkSession,
    source_dir: str,
    term_vectors: DataFrame,
    keyword_path: str,
    embedding_path: str,
    checkpoint_dir: str,
    encoder=None,
    start_ts: dt.datetime | None = None,
    files_per_batch: int = 1,
) -> None:
    """Process every mart file now in ``source_dir`` and stop; a restart resumes from the checkpoint.

    Batch ``n`` is stamped ``start_ts`` plus ``n`` seconds, so a replayed
    batch gets the stamp it had the first time.
    """
    encoder = encoder or embedding.HashingEncoder()
    start_ts = start_ts or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    terms = durable(term_vectors)
    stream = spark.readStream.schema(MART_TEXT).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)

    def run(df, epoch):
        stamp = start_ts + dt.timedelta(seconds=int(epoch))
        embed_batch(spark, df, terms, keyword_path, embedding_path, encoder, stamp)

    query = (
        stream.writeStream.foreachBatch(run)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception():
        raise query.exception()
