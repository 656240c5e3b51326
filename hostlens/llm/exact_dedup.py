"""Groups of documents whose texts are equal but for the case of A-Z."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm.native import fold_case
from hostlens.sources.tables import table


def exact_groups(docs: DataFrame, keep: str = "min", content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per document with the document that stays of its group.

    Documents meet by a 128-bit hash of the folded text. Within a hash the texts
    themselves are grouping keys, so texts that merely share the hash stay apart.
    Each task first reduces its own rows to one per text, so a text that fills a
    third of the table costs no more than any other.

    ``keep`` is "min" or "max": the smallest or the largest doc_id stays. A null
    text equals an empty one. Rows that repeat a doc_id with the same text share
    their decision. A null doc_id never stays while its group has another, and
    ``kept`` is false for it. An empty table gives no rows.

    Returns doc_id, keep_id, group_size, kept, text_sha256.
    """
    if keep not in ("min", "max"):
        raise ValueError(f"keep must be min or max, not {keep!r}")
    body = fold_case(F.col("text"))
    rows = docs.select("doc_id", body.alias("body"))
    groups = (
        rows.groupBy(content_hash(F.col("body")).alias("hash"), "body")
        .agg((F.min if keep == "min" else F.max)("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("hash", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    members = rows.select("doc_id", content_hash(F.col("body")).alias("hash"), F.sha2("body", 256).alias("text_sha256"))
    return members.join(groups, ["hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"), "text_sha256")


def exact_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies in the documents table; the newest copy, with the largest doc_id, stays."""
    return exact_groups(table(spark, data_dir, "documents"), keep="max")


#: What exact_duplicates_job returns, for DuckDB.
EXACT_DUPLICATES_SQL = """
WITH folded AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
    FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(body) AS text_sha256
FROM folded
WINDOW same AS (PARTITION BY body)
"""
