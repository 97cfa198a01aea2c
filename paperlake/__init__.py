"""paperlake: scholarly-paper metadata jobs on Spark.

The package turns bulk snapshots and landed feed results into a partitioned
lake, upserts the lake into a paper table, builds taxonomy-enriched marts with
data tests, reports dashboard tiles, embeds papers with a pluggable encoder and
answers cosine top-k searches. Every step is a DataFrame job.

Layout:
    functions/  column expressions used across jobs (text, dates, flags, ids)
    sources/    readers and writers: snapshot, lake, seeds, paper table, embeddings
    operators/  DataFrame -> DataFrame transformations
    plans/      end-to-end jobs over a folder of input tables
    streaming/  Structured Streaming forms of the incremental jobs
"""

__version__ = "0.1.0"
