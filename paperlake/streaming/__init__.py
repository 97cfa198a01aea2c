"""Structured Streaming forms of the incremental jobs.

Each job reads its input folder as a file stream, processes micro-batches in
``foreachBatch`` and records progress in a checkpoint folder, so a stopped job
restarts where it left off. Every batch is idempotent (it rewrites whole
partitions from deduplicated rows, or merges newer-only), so a batch replayed
after a failure changes nothing twice.
"""
