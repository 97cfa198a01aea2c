"""Readers and writers: snapshot files and archives, the NDJSON lake, seeds, the paper table."""
