"""Long passages that occur more than once in a corpus, removed byte by byte.

A string of 400 bytes is filed under the smallest hash among the 200-byte strings in
it, so equal strings are filed together wherever they stand. Neighbouring strings of
a text mostly share that hash; such a run is one row. Runs whose text occurs again
as a whole are settled by counting. Only where runs of one hash differ, around the
edges of passages and edits, their text is sent along, and a suffix array with its
common prefixes finds the strings that they share. A passage with very many different
surroundings gives more such text than one task should sort; its strings are counted
by their own hashes, which any number of tasks can do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm.native import filled, written
from hostlens.llm.rolling import Texts, slices
from hostlens.llm.suffixes import common_prefixes, suffix_array
from hostlens.sources.tables import table

PASSAGE_BYTES = 400
#: Text of differing runs that one task sorts. Runs of one hash with more text are counted instead.
BUCKET_BYTES = 1 << 20


def _runs(texts: Texts, size: int) -> tuple[np.ndarray, ...]:
    """Runs of passage starts with one smallest hash.

    Returns for each its text, first start, number of starts, that hash, and whether
    it may repeat itself: then the hash occurs both at the start of one of its
    passages and, elsewhere, at the end of one.
    """
    gram, n = size // 2, len(texts.data)
    none = np.zeros(0, dtype=np.int64)
    if n < size:
        return none, none, none, none.astype(np.uint64), none.astype(bool)
    places = np.arange(n - gram + 1)
    hashes = texts.hashes(places, places + gram)
    least, span = hashes, 1
    while span < size - gram + 1:
        step = min(span, size - gram + 1 - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    owner = np.repeat(np.arange(len(texts)), texts.lengths)[: len(least)]
    valid = np.flatnonzero(np.arange(len(least)) + size <= texts.offsets[owner + 1])
    if not len(valid):
        return none, none, none, none.astype(np.uint64), none.astype(bool)
    new = np.append(True, (np.diff(valid) > 1) | (owner[valid[1:]] != owner[valid[:-1]])
                    | (least[valid[1:]] != least[valid[:-1]]))
    first = np.flatnonzero(new)
    far = size - gram
    left = np.minimum.reduceat(np.where(hashes[valid] == least[valid], valid, n), first)
    right = np.maximum.reduceat(np.where(hashes[valid + far] == least[valid], valid + far, -1), first)
    return (owner[valid[first]], valid[first], np.diff(np.append(first, len(valid))), least[valid[first]],
            (left < n) & (right >= 0) & (left != right))


def _keys(texts: Texts) -> pa.Array:
    return pa.array(texts.hashes(texts.offsets[:-1], texts.offsets[1:]).view(np.int64))


def repeated_spans(docs: DataFrame, size: int = PASSAGE_BYTES, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """text_key and, in an array, the starts (from, to) of repeated passages of each text that has some."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, texts in slices(batch.column(0)):
                owner, start, count, least, inner = _runs(texts, size)
                whole = texts.hashes(start, start + count + size - 1)
                yield pa.RecordBatch.from_arrays(
                    [_keys(texts).take(pa.array(owner)), pa.array(start - texts.offsets[owner]), pa.array(count),
                     pa.array(least.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(inner)],
                    names=["text_key", "start", "n", "least", "whole", "inner"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(r["least"], r["whole"], text[r["start"] : r["start"] + r["n"] + size - 1], r["crowded"])
                    for text, runs in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) for r in runs]
            columns = zip(*rows) if rows else ((), (), (), ())
            types = pa.int64(), pa.int64(), pa.binary(), pa.bool_()
            yield pa.RecordBatch.from_arrays([pa.array(*x) for x in zip(columns, types)], names=["least", "whole", "text", "crowded"])

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, texts in slices(batch.column(2)):
                counts = texts.lengths - size + 1
                owner = np.repeat(np.arange(len(texts)), counts)
                at = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
                start = texts.offsets[owner] + at
                runs = batch.slice(row, end - row).select(["least", "whole"]).take(pa.array(owner))
                yield pa.RecordBatch.from_arrays([*runs.columns, pa.array(at), pa.array(texts.hashes(start, start + size).view(np.int64))],
                                                 names=["least", "whole", "at", "string"])

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        data = np.frombuffer(b"".join(rows["text"]), dtype=np.uint8)
        ends = np.cumsum(rows["text"].str.len().to_numpy())
        order = suffix_array(data, size)
        order = order[order + size <= ends[np.searchsorted(ends, order, side="right")]]
        same = common_prefixes(data, order, size) >= size
        repeated = np.sort(order[same | np.append(same[1:], False)])
        owner = np.searchsorted(ends, repeated, side="right")
        first = np.flatnonzero(np.append(True, (np.diff(repeated) > 1) | (np.diff(owner) > 0))) if len(repeated) else repeated
        last = np.append(first[1:], len(repeated))[: len(first)] - 1
        begins = (ends - rows["text"].str.len().to_numpy())[owner[first]]
        return pd.DataFrame({"least": rows["least"].to_numpy()[owner[first]], "whole": rows["whole"].to_numpy()[owner[first]],
                             "from": repeated[first] - begins, "to": repeated[last] - begins + 1})

    runs = written(docs.select(filled(F.col("text")).alias("text")).mapInArrow(
        find, "text_key long, start long, n long, least long, whole long, inner boolean"), "passage-runs")
    kinds = written(runs.groupBy("least", "whole").agg(
        F.count(F.lit(1)).alias("times"), F.max("inner").alias("inner"), F.min(F.struct("text_key", "start", "n")).alias("sample")), "passage-kinds")
    unclear = written(
        kinds.join(kinds.groupBy("least").agg(
            F.count(F.lit(1)).alias("kinds"), F.sum(F.col("sample.n") + size).alias("n_bytes")), "least")
        .where("kinds > 1 OR (inner AND times = 1)")
        .select("least", "whole", "sample.*", (F.col("n_bytes") > bucket_bytes).alias("crowded")), "passage-edges")
    n_bytes = unclear.where("NOT crowded").agg(F.sum(F.col("n") + size)).first()[0] or 0
    wanted = unclear.groupBy("text_key").agg(F.collect_list(F.struct("least", "whole", "start", "n", "crowded")).alias("runs"))
    texts = written(keyed(docs).dropDuplicates(["text_key"]).join(wanted, "text_key").select(F.col("text").cast("binary"), "runs")
                    .mapInArrow(cut, "least long, whole long, text binary, crowded boolean"), "passage-edge-texts")
    edges = (texts.where("NOT crowded").groupBy(F.pmod("least", F.lit(1 + n_bytes // bucket_bytes)))
             .applyInPandas(compare, "least long, whole long, `from` long, `to` long"))
    # Strings that occur once are where they were seen; all between them in a run are repeated.
    once = (texts.where("crowded").mapInArrow(single, "least long, whole long, at long, string long")
            .groupBy("least", "string").agg(F.count(F.lit(1)).alias("times"), F.min(F.struct("whole", "at")).alias("place"))
            .where("times = 1").groupBy("least", "place.whole").agg(F.array_sort(F.collect_list("place.at")).alias("places")))
    places = F.coalesce("places", F.array().cast("array<long>"))
    gaps = F.zip_with(F.concat(F.array(F.lit(-1).cast("long")), places), F.concat(places, F.array("n")),
                      lambda before, after: F.struct((before + 1).alias("from"), after.alias("to")))
    counted = (unclear.where("crowded").select("least", "whole", "n").join(once, ["least", "whole"], "left")
               .select("least", "whole", F.inline(gaps)).where("`from` < `to`"))
    settled = kinds.where("times > 1").select("least", "whole", F.lit(0).cast("long").alias("from"), F.col("sample.n").alias("to"))
    return (runs.join(settled.unionByName(edges).unionByName(counted), ["least", "whole"])
            .select("text_key", (F.col("start") + F.col("from")).alias("from"), (F.col("start") + F.col("to")).alias("to"))
            .distinct().groupBy("text_key").agg(F.collect_list(F.struct("from", "to")).alias("spans")))


def keyed(docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` with text filled, and text_key, which equal texts share."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            for row, end, texts in slices(batch.column(at)):
                part = batch.slice(row, end - row)
                yield pa.RecordBatch.from_arrays([*part.columns, _keys(texts)], names=[*part.schema.names, "text_key"])

    rows = docs.withColumn("text", filled(F.col("text")))
    return rows.mapInArrow(add, rows.withColumn("text_key", F.lit(None).cast("long")).schema)


def without_repeats(docs: DataFrame, size: int = PASSAGE_BYTES, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """What is left of each text without the passages of ``size`` bytes that start elsewhere, too.

    Every occurrence goes, overlapping ones included, judged on the whole input;
    passages do not reach from one document into the next. Null counts as empty, and
    repeated rows repeat each other. Returns doc_id, n_bytes, n_removed, n_spans
    (removed stretches) and kept (the remaining bytes).
    """

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                gone = np.zeros(len(text) + 1, dtype=np.int64)
                for span in spans or ():
                    gone[span["from"]] += 1
                    gone[span["to"] + size - 1] -= 1
                gone = np.cumsum(gone)[:-1] > 0
                kept = np.frombuffer(text, dtype=np.uint8)[~gone].tobytes()
                out.append((len(text), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), kept))
            sizes, removed, n_spans, kept = zip(*out) if out else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(n_spans, pa.int64()), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    spans = written(repeated_spans(docs, size, bucket_bytes), "repeated-passages")
    return (keyed(docs.select(F.col("doc_id").cast("long"), "text")).join(spans, "text_key", "left")
            .select("doc_id", F.col("text").cast("binary"), "spans")
            .mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats: doc_id, n_bytes, n_removed, n_spans and a digest of what stays."""
    return without_repeats(table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
