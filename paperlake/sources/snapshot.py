"""The bulk snapshot: JSON lines, plain or inside zip archives.

A line is kept only if, stripped of outer white space, it is a strict JSON
object. ``try_parse_json`` rejects blank, broken, cut-off and single-quoted
lines; the declared snapshot schema is then read field by field from the
parsed value, so names match exactly and a field of the wrong type is null.
"""

from __future__ import annotations

import io
import zipfile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.functions import text
from paperlake.schemas import SNAPSHOT_JSON

# Lines of one archive member are handed to Spark in batches of this many.
ARCHIVE_BATCH_LINES = 10_000


def _field_type(dtype) -> str:
    return dtype.simpleString()


def parse_snapshot_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Parse JSON lines into snapshot entries; undecodable lines are dropped.

    Output columns are the snapshot fields with ``journal_ref`` and
    ``report_no`` spelled with underscores, after any other input columns.
    """
    trimmed = text.strip_ws(value_col)
    # The parser stops after the first value, so text behind the object only shows inside brackets: a
    # comma and another value breaks the one kind, anything else both.
    member = F.try_parse_json(F.concat(F.lit('{"line":'), trimmed, F.lit("}")))
    element = F.try_parse_json(F.concat(F.lit("["), trimmed, F.lit("]")))
    parsed = lines.withColumn("_json", F.when(trimmed.startswith("{") & element.isNotNull(), member))
    kept = parsed.where(F.col("_json").isNotNull())
    fields = [
        F.try_variant_get(F.col("_json"), f"$.line['{f.name}']", _field_type(f.dataType)).alias(f.name.replace("-", "_"))
        for f in SNAPSHOT_JSON.fields
    ]
    others = [c for c in lines.columns if c != value_col]
    return kept.select(*others, *fields)


def snapshot_scan(lines: DataFrame) -> DataFrame:
    """Snapshot entries of a table of raw lines (file_name, line_no, value)."""
    entries = parse_snapshot_lines(lines)
    return entries.withColumn(
        "version_count", F.when(F.col("versions").isNotNull(), F.size("versions")).cast("int")
    )


def read_snapshot_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Snapshot entries from JSON-lines files; ``file_name`` is the file's path.

    Text files split across tasks, so one large snapshot file is read in parallel.
    """
    lines = spark.read.option("lineSep", "\n").text(paths)
    lines = lines.select(F.col("_metadata.file_path").alias("file_name"), F.col("value"))
    return parse_snapshot_lines(lines)


ARCHIVE_LINE_SCHEMA = "archive_path string, member string, line_no bigint, value string"


def _open_path(path: str):
    """Open a file by URI with pyarrow's file systems (local, HDFS, S3, GCS)."""
    from pyarrow import fs as pafs

    if path.startswith("file:"):
        local = path[len("file:"):]
        while local.startswith("//"):
            local = local[1:]
        return open(local, "rb")
    filesystem, inner = pafs.FileSystem.from_uri(path)
    return filesystem.open_input_file(inner)


def _archive_lines(batches):
    """Stream the lines of the first ``.json`` member of each archive; other members are skipped."""
    for batch in batches:
        for path in batch.column("path").to_pylist():
            with _open_path(path) as raw, zipfile.ZipFile(raw) as zf:
                member = next((n for n in zf.namelist() if n.endswith(".json")), None)
                if member is None:
                    continue
                buf = ([], [], [], [])
                with zf.open(member) as fh:
                    wrapper = io.TextIOWrapper(fh, encoding="utf-8", newline="")
                    for no, line in enumerate(_split_lf(wrapper), start=1):
                        for col, v in zip(buf, (path, member, no, line)):
                            col.append(v)
                        if len(buf[3]) >= ARCHIVE_BATCH_LINES:
                            yield _lines_batch(*buf)
                            buf = ([], [], [], [])
                if buf[3]:
                    yield _lines_batch(*buf)


def _split_lf(fh):
    """Lines split at line feeds only, without the line feed."""
    pending = ""
    while True:
        chunk = fh.read(1 << 20)
        if not chunk:
            break
        pending += chunk
        parts = pending.split("\n")
        pending = parts.pop()
        yield from parts
    yield pending


def _lines_batch(paths, members, nos, values):
    return pa.RecordBatch.from_arrays(
        [
            pa.array(paths, pa.string()),
            pa.array(members, pa.string()),
            pa.array(nos, pa.int64()),
            pa.array(values, pa.string()),
        ],
        names=["archive_path", "member", "line_no", "value"],
    )


def archive_lines(spark: SparkSession, archive_glob: str) -> DataFrame:
    """Lines of the first ``.json`` member of each zip archive matching ``archive_glob``.

    Only the archive paths are listed through Spark (the binary content
    column is pruned); each task opens its archives itself and streams the
    member in batches, so no archive is held whole in memory and none passes
    through the driver. A zip cannot be split, so archives spread one per
    task; the lines are then redistributed so parsing uses every core.
    """
    paths = spark.read.format("binaryFile").load(archive_glob).select("path")
    spread = paths.repartition(max(1, spark.sparkContext.defaultParallelism), "path")
    lines = spread.mapInArrow(_archive_lines, ARCHIVE_LINE_SCHEMA)
    return lines.repartition(spark.sparkContext.defaultParallelism)


def archive_scan(spark: SparkSession, archive_glob: str) -> DataFrame:
    """Snapshot entries of zipped archives, parsed as ``snapshot_scan`` parses lines.

    ``file_name`` is the name of the member read, without its ``.json`` suffix.
    """
    lines = archive_lines(spark, archive_glob).withColumn("file_name", F.regexp_replace("member", r"\.json$", ""))
    return snapshot_scan(lines)
