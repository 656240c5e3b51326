"""Column expressions on text that several corpus jobs share."""

from __future__ import annotations

import string

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlens.sources.tables import run_folder

BLANKS = r"[\x09-\x0d\x20]+"


def filled(text: Column) -> Column:
    """The text, or an empty one for null."""
    return F.coalesce(text, F.lit(""))


def fold_case(text: Column) -> Column:
    """A-Z in lower case, everything else as it is; null gives an empty text."""
    text = filled(text)
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def words(text: Column) -> Column:
    """The runs of ``text`` without blanks, in order."""
    return F.array_remove(F.split(filled(text), BLANKS), "")


def once(value: Column, used: Callable[[Column], Column]) -> Column:
    """``used(value)`` with ``value`` computed once per row, however often it is used.

    Inside a higher-order function Spark would compute it anew for each element.
    """
    return F.transform(F.array(value), used)[0]


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps reuse the files instead of computing ``df`` again, also after an
    executor is lost, and Spark plans them with the size that was measured.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sampled(texts: DataFrame, most: int) -> DataFrame:
    """The rows of the first ``most`` distinct texts in hash order.

    Only hashes are sorted and sent to the driver to find where the sample ends.
    """
    order = F.xxhash64("text")
    last = texts.select(order.alias("order")).distinct().orderBy("order").limit(most).agg(F.max("order")).first()[0]
    return texts.where(F.lit(False) if last is None else order <= last)
