"""Documents that contain benchmark items, by MinHash containment search.

A test item of forty words inside a document of twenty thousand barely moves the
document's own hash minima, so minima of both sides cannot be compared. The
search is therefore one-sided: each item is represented by its smallest shingle
hashes, and a document is a candidate if it has one of them anywhere. Items are
partitioned by size; every size class keeps as many minima as it takes for an
item that reaches the threshold to share one for certain. Candidates are then
verified by exact containment of the shingles' words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm.native import filled, fold_case, once, words, written
from hostlens.sources.tables import table

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8


def _runs(items: Column, sizes: list[int], made: Callable[[Column], Column], least: int | None = None) -> Column:
    """``made`` of each run of so many neighbours in an array, without repeats.

    A shorter array has no runs; if it still has ``least`` items, it is a run as a whole.
    """
    def runs(all_items: Column, size: int) -> Column:
        count = F.greatest(F.size(all_items) - size + 1, F.lit(1))
        return F.when(F.size(all_items) >= (least or size), F.transform(
            F.sequence(F.lit(1), count), lambda i: made(F.slice(all_items, i, size)))).otherwise(F.array())

    return F.array_distinct(once(items, lambda all_items: F.concat(*(runs(all_items, size) for size in sizes))))


def _hashes(text: Column, sizes: list[int], least: int | None = None) -> Column:
    """Distinct 64-bit hashes of the word shingles."""
    return _runs(F.transform(words(fold_case(text)), lambda w: F.xxhash64(w)), sizes, F.xxhash64, least)


def _shingles(text: Column, sizes: list[int], least: int | None = None) -> Column:
    return _runs(words(fold_case(text)), sizes, lambda run: F.array_join(run, " "), least)


def text_key(text: Column) -> Column:
    """What documents with the same text share, with or without a doc_id."""
    return F.md5(filled(text))


def leaked_texts(docs: DataFrame, items: DataFrame, size: int = SHINGLE_WORDS,
                 threshold: float = MIN_CONTAINMENT) -> DataFrame:
    """Texts of ``docs`` that hold at least ``threshold`` of an item's shingles.

    ``items`` has item_id and text. Case of A-Z does not matter, nor how blanks
    separate words. An item with fewer words than a shingle is one shingle of its
    own length, found wherever a document has these words in a row. Null and blank
    texts match nothing; repeated documents give one row. Returns text_key,
    item_id, n_shared, n_shingles and containment.
    """
    known = items.select("item_id", F.least(F.size(words(F.col("text"))), F.lit(size)).alias("words"),
                         _shingles(F.col("text"), [size], 1).alias("shingles"),
                         F.array_sort(_hashes(F.col("text"), [size], 1)).alias("hashes"))
    known = written(known.where(F.size("shingles") > 0).distinct(), "benchmark-items")
    # At most ``size`` different numbers; mostly only ``size`` itself.
    sizes = sorted(r.words for r in known.select("words").distinct().collect()) or [size]
    largest = F.pow(F.lit(2), F.ceil(F.log2(F.size("hashes"))))
    minima = (F.floor(largest * (1 - threshold) + 1e-9) + 1).cast("int")
    sketch = written(
        known.select("item_id", F.explode(F.slice("hashes", 1, minima)).alias("hash")), "benchmark-minima")
    candidates = written(
        docs.select(text_key(F.col("text")).alias("text_key"), F.explode(_hashes(F.col("text"), sizes)).alias("hash"))
        .join(sketch, "hash").select("text_key", "item_id").distinct(), "benchmark-candidates")
    shared = F.size(F.array_intersect("found", "shingles"))
    return (
        docs.select(text_key(F.col("text")).alias("text_key"), F.col("text").alias("body"))
        .join(candidates, "text_key")
        .select("text_key", "item_id", _shingles(F.col("body"), sizes).alias("found"))
        .join(known.select("item_id", "shingles"), "item_id")
        .select("text_key", "item_id", shared.alias("n_shared"), F.size("shingles").alias("n_shingles"))
        .distinct()
        .withColumn("containment", F.col("n_shared") / F.col("n_shingles"))
        .where(F.col("containment") >= threshold - 1e-12)
    )


def without_leaks(docs: DataFrame, items: DataFrame, size: int = SHINGLE_WORDS,
                  threshold: float = MIN_CONTAINMENT) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; other rows and columns stay as they are."""
    leaked = written(leaked_texts(docs, items, size, threshold).select(
        F.col("text_key").alias("__leaked_text")).distinct(), "leaked-texts")
    return docs.join(leaked, text_key(docs["text"]) == leaked["__leaked_text"], "left_anti")


def benchmark_leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of a document and a benchmark item it contains: doc_id, item_id, n_shared, n_shingles, containment."""
    docs = table(spark, data_dir, "documents")
    leaked = written(leaked_texts(docs, table(spark, data_dir, "benchmark")), "leaked-texts")
    return (docs.select("doc_id", text_key(F.col("text")).alias("text_key")).join(leaked, "text_key")
            .select("doc_id", "item_id", "n_shared", "n_shingles", "containment"))


#: What benchmark_leaks_job returns, for DuckDB: every document against every item.
BENCHMARK_LEAKS_SQL = r"""
WITH texts AS (
    SELECT 'doc' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT kind, id, list_filter(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[\x09-\x0d\x20]+'), lambda w: w <> '') AS w
    FROM texts
), lengths AS (
    SELECT DISTINCT least(len(w), 5) AS k FROM split WHERE kind = 'item' AND len(w) > 0
), shingles AS (
    SELECT DISTINCT kind, id, unnest(list_transform(range(1, len(w) - k + 2), lambda i: array_to_string(w[i:i + k - 1], ' '))) AS s
    FROM split JOIN lengths ON len(w) >= k AND (kind = 'doc' OR k = least(len(w), 5))
), sizes AS (SELECT id, count(*) AS n_shingles FROM shingles WHERE kind = 'item' GROUP BY id)
SELECT d.id AS doc_id, i.id AS item_id, count(*) AS n_shared, n_shingles, count(*) / n_shingles AS containment
FROM shingles d JOIN shingles i ON d.s = i.s AND d.kind = 'doc' AND i.kind = 'item' JOIN sizes ON sizes.id = i.id
GROUP BY d.id, i.id, n_shingles
HAVING count(*) >= 0.8 * n_shingles - 1e-9
"""
