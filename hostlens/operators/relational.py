"""Projection, cleaning and set operators shared by the jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Remove columns by name; absent names are ignored."""
    return df.drop(*list(names))


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep only ``names``, in that order."""
    return df.select(*names)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns leniently: text that does not parse becomes NULL instead of failing."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def derive_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add or replace columns in one projection."""
    return df.withColumns(dict(exprs))


def complete(df: DataFrame, subset: Sequence[str] | None = None) -> Column:
    """True when no column of ``subset`` (default: every column) is NULL or a floating NaN."""
    types = dict(df.dtypes)
    ok = F.lit(True)
    for c in subset if subset is not None else df.columns:
        ok = ok & F.col(c).isNotNull()
        if types[c] in ("double", "float"):
            ok = ok & ~F.isnan(F.col(c))
    return ok


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows holding a NULL, or a floating NaN, in ``subset`` (default: every column).

    Written as one conjunction of null tests rather than ``na.drop`` so the
    optimizer's constraint inference stays linear over wide parsed projections.
    """
    return df.where(complete(df, subset))


def move_last(df: DataFrame, name: str) -> DataFrame:
    """Move one column to the last position."""
    return df.select(*[c for c in df.columns if c != name], name)


def union_aligned(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL aligned by column name to the first frame.

    Duplicates are kept; columns a later frame has beyond the first frame's are
    discarded; a later frame lacking one of the first frame's columns raises.
    """
    if not frames:
        raise ValueError("union_aligned needs at least one frame")
    cols = frames[0].columns
    aligned = [frames[0]]
    for i, f in enumerate(frames[1:], start=1):
        missing = [c for c in cols if c not in f.columns]
        if missing:
            raise ValueError(f"frame {i} lacks columns {missing}")
        aligned.append(f.select(*cols))
    return reduce(lambda a, b: a.unionByName(b), aligned)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first row by ``order`` (give descending columns for 'latest').

    One shuffle on the key; ties that ``order`` leaves open must be exact repeats.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank")
