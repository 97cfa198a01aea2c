"""Data tests (not null, unique) and table profiles.

Each check is one aggregate pass per table: all of a table's not-null counts
come from a single ``agg``, and uniqueness is a ``groupBy`` that combines
map-side, so a value repeated in a third of all rows costs one row per task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_counts(df: DataFrame, table_name: str, columns: Iterable[str]) -> DataFrame:
    """One row per column: rows whose value is null. Empty strings are not null."""
    cols = list(columns)
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    return wide.selectExpr(
        f"'{table_name}' AS table_name",
        f"stack({len(cols)}, {stack}) AS (column_name, null_rows)",
    )


def check_not_null(checks: Mapping[str, tuple[DataFrame, Iterable[str]]]) -> DataFrame:
    """Null counts for each (table, columns) entry; 0 means the check passes."""
    return _union([null_counts(df, name, cols) for name, (df, cols) in checks.items()])


def repeated_values(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """Values that occur more than once, nulls ignored, compared exactly."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(
            F.lit(table_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            "value",
            "occurrences",
        )
    )


def check_unique(checks: Iterable[tuple[str, DataFrame, str]]) -> DataFrame:
    """Repeated values for each (table name, frame, column); a passing column gives no rows."""
    return _union([repeated_values(df, name, col) for name, df, col in checks])


def data_test_failures(tests: Iterable[tuple[str, DataFrame, str, str]]) -> DataFrame:
    """Failure count per declared test; every test is reported, passing or not.

    not_null counts rows whose value is null; unique counts distinct non-null
    values that occur more than once. A relation is read once for each column
    tested for uniqueness, and the first of these passes counts all its nulls.
    """
    relations: dict[str, tuple[DataFrame, dict[str, list[str]]]] = {}
    for relation, df, column, test in tests:
        if test not in ("not_null", "unique"):
            raise ValueError(f"unknown data test {test!r}")
        columns = relations.setdefault(relation, (df, {"not_null": [], "unique": []}))[1]
        columns[test].append(column)
    frames = []
    for relation, (df, columns) in relations.items():
        nulls = columns["not_null"]
        for key in columns["unique"] or [None]:
            null_rows = [F.count_if(F.col(c).isNull()).alias(f"nulls_{i}") for i, c in enumerate(nulls)]
            results = [(c, "not_null", F.sum(f"nulls_{i}")) for i, c in enumerate(nulls)]
            if key is None:
                counts = df.agg(*null_rows)
            else:
                counts = df.groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("n"), *null_rows)
                results.append((key, "unique", F.count_if(F.col("key").isNotNull() & (F.col("n") > 1))))
            wide = counts.agg(*[F.coalesce(n, F.lit(0)).cast("bigint").alias(f"r{i}") for i, (_, _, n) in enumerate(results)])
            rows = [
                F.struct(F.lit(c).alias("column_name"), F.lit(test).alias("test"), F.col(f"r{i}").alias("failures"))
                for i, (c, test, _) in enumerate(results)
            ]
            frames.append(wide.select(F.lit(relation).alias("relation"), F.inline(F.array(*rows))))
            nulls = []
    return _union(frames)


_TYPE_NAMES = {
    T.StringType: "STRING",
    T.LongType: "BIGINT",
    T.IntegerType: "BIGINT",
    T.DoubleType: "DOUBLE",
    T.FloatType: "DOUBLE",
    T.BooleanType: "BOOLEAN",
    T.DateType: "DATE",
    T.TimestampType: "TIMESTAMP",
    T.TimestampNTZType: "TIMESTAMP",
}


def _type_name(dtype: T.DataType) -> str:
    for cls, name in _TYPE_NAMES.items():
        if isinstance(dtype, cls):
            return name
    return dtype.simpleString().upper()


def schema_rows(table_name: str, schema: T.StructType) -> list[tuple]:
    """(table, position, column, type, mode) of a schema; arrays report their element type."""
    out = []
    for pos, field in enumerate(schema.fields, start=1):
        if isinstance(field.dataType, T.ArrayType):
            out.append((table_name, pos, field.name, _type_name(field.dataType.elementType), "REPEATED"))
        else:
            out.append((table_name, pos, field.name, _type_name(field.dataType), "NULLABLE"))
    return out


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count and column names, types and modes of each table.

    Counts are one aggregate per table; the schema rows are metadata, a few
    dozen rows, joined to the counts by table name.
    """
    spark = next(iter(tables.values())).sparkSession
    rows = [r for name, df in tables.items() for r in schema_rows(name, df.schema)]
    cols = spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, mode string"
    )
    counts = _union(
        [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
         for name, df in tables.items()]
    )
    return cols.join(F.broadcast(counts), "table_name").select(
        "table_name", "position", "column_name", "data_type", "mode", "row_count"
    )


def load_gaps(received: DataFrame, lake_ids: DataFrame, table_ids: DataFrame) -> DataFrame:
    """Received papers that are missing further on, per source, category and month.

    ``received`` has source, lake_category, lake_month and arxiv_id, repeats
    allowed. A paper found anywhere in the lake (or the paper table) is not
    missing there. Groups without gaps show 0.
    """
    keys = ["source", "lake_category", "lake_month"]
    papers = received.select(*keys, "arxiv_id").where(F.col("arxiv_id").isNotNull()).distinct()
    in_lake = lake_ids.select("arxiv_id").distinct().withColumn("in_lake", F.lit(True))
    in_table = table_ids.select("arxiv_id").distinct().withColumn("in_table", F.lit(True))
    return (
        papers.join(in_lake, "arxiv_id", "left")
        .join(in_table, "arxiv_id", "left")
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("received"),
            F.count_if(F.col("in_lake").isNull()).alias("missing_in_lake"),
            F.count_if(F.col("in_table").isNull()).alias("missing_in_table"),
        )
    )
