"""Copying published tables to a warehouse over JDBC and reading them back in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def text_column_types(df: DataFrame, width: int = 32_672) -> str:
    """``createTableColumnTypes`` declaring every text column wide enough that nothing is cut."""
    return ", ".join(f"{f.name} VARCHAR({width})" for f in df.schema.fields if isinstance(f.dataType, T.StringType))


def warehouse_load(df: DataFrame, url: str, table: str, properties: dict | None = None,
                   num_partitions: int | None = None) -> None:
    """Create or replace ``table`` with the rows of ``df``; each partition writes over its own connection."""
    props = dict(properties or {})
    writer = df.write.mode("overwrite").option("createTableColumnTypes", text_column_types(df))
    if num_partitions:
        writer = writer.option("numPartitions", num_partitions)
    writer.jdbc(url, table, properties=props)


def id_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict | None = None):
    """Smallest and largest value of ``column``, read with one aggregate query on the warehouse."""
    q = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b"
    row = spark.read.jdbc(url, q, properties=dict(properties or {})).first()
    return row["LO"] if "LO" in row else row[0], row["HI"] if "HI" in row else row[1]


def warehouse_scan(spark: SparkSession, url: str, table: str, split_on: str, num_partitions: int,
                   properties: dict | None = None) -> DataFrame:
    """Read ``table`` as ``num_partitions`` parallel ranges of ``split_on``.

    Spark's range predicates cover every value exactly once: the first range
    also takes values below the lower bound and NULLs, the last those above.
    """
    lo, hi = id_bounds(spark, url, table, split_on, properties)
    if lo is None:
        return spark.read.jdbc(url, table, properties=dict(properties or {}))
    return spark.read.jdbc(url, table, column=split_on, lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=num_partitions, properties=dict(properties or {}))
