"""Token ids of documents as compact binary blocks.

Ids are packed into 64-bit words. The top four bits of a word select how many ids
it holds and how wide each is, so common (small) ids take fewer bits. Blocks carry
the place of each document, so any of them can be read on its own. The files are a
Parquet table with a row per block, which Spark commits whole or not at all.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostlens.llm.encoding import text_slices, word_encoder
from hostlens.llm.native import filled
from hostlens.sources.tables import run_folder, table

#: Ids per word for each selector; each id takes 60 // count bits.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
#: A word with this selector is followed by one whole 64-bit value.
ESCAPE = 15
END_ID = 0
#: Text bytes per block.
BLOCK_BYTES = 1 << 19


def pack(ids: np.ndarray) -> np.ndarray:
    """Pack non-negative 64-bit integers into words; :func:`unpack` is the inverse."""
    ids = np.ascontiguousarray(ids, dtype=np.uint64)
    n = len(ids)
    widths = np.zeros(n + int(COUNTS[0]), dtype=np.uint8)
    widths[:n] = np.searchsorted(np.uint64(1) << np.arange(61, dtype=np.uint64), ids, side="right")
    widths[n:] = 255  # no word reaches beyond the last id
    # The widest of the next ids, for more and more of them; the largest count that still fits wins.
    takes, selector = np.zeros(n, dtype=np.uint8), np.full(n, ESCAPE, dtype=np.uint8)
    widest, count = widths, 1
    for s in range(len(COUNTS) - 1, -1, -1):
        while count < COUNTS[s]:
            more = min(count, int(COUNTS[s]) - count)
            widest = np.maximum(widest[:-more], widest[more:])
            count += more
        fits = widest[:n] <= WIDTHS[s]
        if len(fits) == n:
            takes[fits], selector[fits] = COUNTS[s], s
    step = np.maximum(takes, 1).tolist()
    at, starts = 0, []
    while at < n:
        starts.append(at)
        at += step[at]
    starts = np.array(starts, dtype=np.int64)
    selector = selector[starts]
    words = selector.astype(np.uint64) << np.uint64(60)
    for s in range(len(COUNTS)):
        here = np.flatnonzero(selector == s)
        for k in range(COUNTS[s] if len(here) else 0):
            words[here] |= ids[starts[here] + k] << np.uint64(k * WIDTHS[s])
    escaped = np.flatnonzero(selector == ESCAPE)
    return np.insert(words, escaped + 1, ids[starts[escaped]])


def unpack(words: np.ndarray) -> np.ndarray:
    """The integers that :func:`pack` made ``words`` of."""
    words = np.ascontiguousarray(words, dtype=np.uint64)
    selector = (words >> np.uint64(60)).astype(np.int64)
    # A value behind an escape may look like an escape itself; only every other one of a run is.
    plain = np.ones(len(words), dtype=bool)
    for at in np.flatnonzero(selector == ESCAPE):
        if plain[at]:
            plain[at + 1] = False
    selector[~plain] = len(COUNTS)
    held = np.append(COUNTS, [1, 0, 0])[selector]
    starts = np.cumsum(held) - held
    out = np.zeros(held.sum(), dtype=np.uint64)
    for s in range(len(COUNTS)):
        here = np.flatnonzero(selector == s)
        for k in range(COUNTS[s] if len(here) else 0):
            out[starts[here] + k] = words[here] >> np.uint64(k * WIDTHS[s]) & np.uint64((1 << int(WIDTHS[s])) - 1)
    raw = np.flatnonzero(~plain)
    out[starts[raw]] = words[raw]
    return out


BLOCKS = "part int, block int, doc_id array<long>, n_tokens array<long>, words binary"


def write_token_blocks(docs: DataFrame, path: str, tokenizer: str, order: Column | None = None) -> None:
    """Encode the whole texts of ``docs`` and write them to ``path`` by ``order``, or else in ascending doc_id order.

    ``tokenizer`` is a file of the tokenizers library that every executor can read.
    Id 0 ends each document. A null text is empty and gives just the end id; null
    doc_ids come first, repeated rows are written each time, and an empty table
    gives an empty folder of blocks.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, end = word_encoder(tokenizer), np.array([END_ID], dtype="<u4").tobytes()
        part, block = TaskContext.get().partitionId(), 0
        for batch in batches:
            for row, texts in text_slices(batch.column(1), BLOCK_BYTES):
                ids = [found + end for found in encoder.encode(texts)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part], pa.int32()), pa.array([block], pa.int32()),
                     pa.array([batch.column(0).slice(row, len(texts)).to_pylist()], pa.list_(pa.int64())),
                     pa.array([[len(found) // 4 for found in ids]], pa.list_(pa.int64())),
                     pa.array([pack(np.frombuffer(b"".join(ids), dtype="<u4")).tobytes()], pa.binary())],
                    names=["part", "block", "doc_id", "n_tokens", "words"])
                block += 1

    first = "doc_id" if order is None else "__order"
    ordered = docs.select(F.col("doc_id").cast("long"), filled(F.col("text")).alias("text"),
                          *([] if order is None else [order.alias(first)]))
    (ordered.repartitionByRange(first, F.xxhash64("text")).sortWithinPartitions(first, "text").select("doc_id", "text")
     .mapInArrow(encode, BLOCKS).write.parquet(path))


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The documents in the blocks of ``path``.

    Returns doc_id, start (ids of all documents before it), n_tokens (with the end
    id) and ids_crc32 (crc32 of its ids as little-endian 32-bit integers).
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    length = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)
    # One row per file, and per block of a file.
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    earlier = blocks.groupBy("part").agg(F.sum(length).alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before.orderBy("part")), F.lit(0)).alias("before_part"))
    inside = blocks.select("part", "block", length.alias("n")).select(
        "part", "block", F.coalesce(F.sum("n").over(before.partitionBy("part").orderBy("block")), F.lit(0)).alias("before_block"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, block, doc_ids, counts, words in zip(*(batch.column(k) for k in range(5))):
                counts = counts.values.to_numpy()
                ids = unpack(np.frombuffer(words.as_buffer(), dtype="<u8")).astype("<u4")
                ends = np.cumsum(counts)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends - counts, ends)]
                n = len(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.as_py()] * n, pa.int32()), pa.array([block.as_py()] * n, pa.int32()),
                     doc_ids.values, pa.array(ends - counts), pa.array(counts), pa.array(sums, pa.int64())],
                    names=["part", "block", "doc_id", "inner", "n_tokens", "ids_crc32"])

    decoded = blocks.mapInArrow(
        decode, "part int, block int, doc_id long, inner long, n_tokens long, ids_crc32 long")
    return decoded.join(earlier, "part").join(inside, ["part", "block"]).select(
        "doc_id", (F.col("before_part") + F.col("before_block") + F.col("inner")).alias("start"), "n_tokens", "ids_crc32")


def token_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the documents table with the byte-level tokenizer in $TOKENIZER_DIR, and report what the files hold."""
    return encoded(table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def encoded(docs: DataFrame, tokenizer: str, order: Column | None = None) -> DataFrame:
    """Write ``docs`` as token blocks to a new shared folder, by ``order`` or else by doc_id, and read them back."""
    path = run_folder(docs.sparkSession, "token-blocks")
    write_token_blocks(docs, path, tokenizer, order)
    return read_token_blocks(docs.sparkSession, path)
