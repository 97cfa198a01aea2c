"""A table of rows by paper that is changed in parts: Parquet folders per run and bucket.

Papers are dealt to a fixed number of buckets by a hash of their id. A run that
replaces papers writes all rows of the buckets it touches to a folder of its own.
Of each bucket, the newest finished run counts. A run that is stopped therefore
changes nothing, and readers never see half of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class BucketedTable:
    """Rows with an ``arxiv_id``, which is never null, at ``path``. All runs must use the same number of buckets."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, buckets: int = 64) -> None:
        self.spark, self.path, self.schema, self.buckets = spark, path.rstrip("/"), schema, buckets

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("arxiv_id"), F.lit(self.buckets)).cast("int")

    def _folders(self, path: str) -> list[str]:
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        folder = hadoop.Path(path)
        files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return sorted(f.getPath().getName() for f in files.listStatus(folder)) if files.exists(folder) else []

    def current(self) -> dict[int, str]:
        """The folder that counts for each bucket."""
        out = {}
        for run in self._folders(self.path):
            names = self._folders(f"{self.path}/{run}")
            if "_SUCCESS" in names:
                out |= {int(n.partition("=")[2]): f"{self.path}/{run}/{n}" for n in names if n.startswith("bucket=")}
        return out

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """All rows, or those of some buckets; other folders are not opened."""
        paths = [path for bucket, path in self.current().items() if buckets is None or bucket in buckets]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths).where("arxiv_id IS NOT NULL")

    def _write(self, rows: DataFrame, touched: list[int]) -> None:
        # A row without an id keeps the folder of a bucket that has no other row.
        marks = self.spark.createDataFrame([(b,) for b in touched], "bucket int")
        rows = rows.select(*self.schema.fieldNames()).withColumn("bucket", self._bucket()).unionByName(marks, allowMissingColumns=True)
        last = max((int(r.partition("=")[2]) for r in self._folders(self.path) if r.startswith("run=")), default=0)
        rows.repartition("bucket").write.partitionBy("bucket").parquet(f"{self.path}/run={last + 1:08d}")

    def create(self, rows: DataFrame) -> None:
        """Write the table's first run."""
        self._write(rows, list(range(self.buckets)))

    def replace(self, ids: DataFrame, rows: DataFrame) -> None:
        """Put ``rows`` in the place of all rows of the papers in ``ids`` (arxiv_id). Other papers stay as they are."""
        touched = [r[0] for r in ids.select(self._bucket()).distinct().collect()]
        if touched:
            self._write(self.read(touched).join(ids.select("arxiv_id"), "arxiv_id", "left_anti").unionByName(rows), touched)
