"""Values of a small table looked up for each row, and small tables as literals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_ENTRIES = 100_000


def bounded_rows(df: DataFrame, max_entries: int = DEFAULT_MAX_ENTRIES):
    """The rows of ``df`` if it holds at most ``max_entries`` rows, else ``None``."""
    rows = df.limit(max_entries + 1).collect()
    return rows if len(rows) <= max_entries else None


def map_literal(pairs: dict, key_type: str = "string", value_type: str = "string") -> Column:
    """A MAP literal from a Python dict (keys must be non-null)."""
    if not pairs:
        return F.create_map().cast(f"map<{key_type},{value_type}>")
    keys = list(pairs.keys())
    values = [pairs[k] for k in keys]
    return F.map_from_arrays(
        F.lit(keys).cast(f"array<{key_type}>"), F.lit(values).cast(f"array<{value_type}>")
    )


def lookup(df: DataFrame, key_col: Column, table: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Add ``out`` = ``table[value]`` where ``table[key]`` equals ``key_col`` (NULL when absent).

    Spark sends the table to the rows while it is small, and shuffles both beyond that.
    """
    right = table.groupBy(F.col(key).alias("__lookup_key")).agg(F.min(value).alias(out))
    return df.withColumn("__key", key_col).join(right, F.col("__key") == F.col("__lookup_key"), "left").drop(
        "__key", "__lookup_key")
