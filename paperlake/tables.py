"""Reading the input tables of a tables folder, one Parquet dataset per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ORDINAL = "_ordinal"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def with_row_order(df: DataFrame) -> DataFrame:
    """Add ``_ordinal``, the position of each row in its Parquet input (file, row index).

    The value comes from the scan's file metadata, so it is deterministic and
    does not block filter pushdown the way a generated id would.
    """
    return df.withColumn(
        ORDINAL,
        F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")),
    )
