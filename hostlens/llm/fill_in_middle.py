"""Documents rearranged so that a model learns to fill in a missing middle.

A text is cut at two random word ends into prefix, middle and suffix, and the
middle moves to the end. The cuts depend on the seed and the doc_id alone, so every
run and every retried task makes the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm.native import filled
from hostlens.llm.rank_index import RankIndex
from hostlens.llm.rolling import Texts, slices
from hostlens.sources.tables import table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
COLUMNS = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def _unit_ends(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets where units end, each text's start before its own; and the index of each text's start.

    A unit is a word with the blanks before it, or the blanks at the end of a text.
    """
    _, word_ends, first = texts.words()
    begins, ends = texts.offsets[:-1], texts.offsets[1:]
    last = np.where(np.diff(first) > 0, np.append(word_ends, 0)[first[1:] - 1], begins)
    trailing = np.flatnonzero(last < ends)
    bounds = np.concatenate([begins, word_ends, ends[trailing]])
    # By text, and in each its start, its words and the blanks at its end.
    owner = np.concatenate([np.arange(len(texts)), np.repeat(np.arange(len(texts)), np.diff(first)), trailing])
    order = np.lexsort((bounds, owner))
    return bounds[order], np.searchsorted(owner[order], np.arange(len(texts) + 1))


def _chars(data: np.ndarray) -> int:
    """Code points in UTF-8 bytes."""
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """Rearrange ``percent`` of the documents (doc_id, text).

    Returns per document: doc_id, n (its units: words with the blanks before them),
    form, prefix_chars and middle_chars (code points; null if plain) and output.
    Form ``psm`` gives prefix, suffix, middle behind their marks, ``spm`` suffix,
    prefix, middle. Texts that are null, empty or hold a mark stay ``plain``, a null
    text as an empty one. Cuts are drawn by doc_id, so rows with the same one, null
    included, draw the same numbers. An empty table gives no rows; other columns are ignored.
    """
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def rearranged(texts: Texts, doc_ids: list[int | None]) -> Iterator[tuple]:
        bounds, first = _unit_ends(texts)
        index = RankIndex(bounds)
        draws = np.array([[int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
                          for digest in (sha256(f"{seed}:{doc_id}".encode()).hexdigest() for doc_id in doc_ids)])
        units = np.diff(first) - 1
        cuts = index[first[:-1, None] + np.sort(draws[:, :2] % (units[:, None] + 1), axis=1)]
        for k, (doc_id, n, (low, high)) in enumerate(zip(doc_ids, units.tolist(), cuts.tolist())):
            begin, end = texts.offsets[k], texts.offsets[k + 1]
            text = texts.data[begin:end].tobytes()
            if not text or draws[k, 2] % 100 >= percent or any(m in text for m in marks):
                yield doc_id, n, "plain", None, None, text
                continue
            prefix, middle, suffix = (texts.data[a:b] for a, b in ((begin, low), (low, high), (high, end)))
            suffix_first = draws[k, 3] % 100 < suffix_first_percent
            order = [(marks[0], prefix), (marks[1], suffix)][:: -1 if suffix_first else 1]
            yield (doc_id, n, "spm" if suffix_first else "psm", _chars(prefix), _chars(middle),
                   b"".join(part for pair in [*order, (marks[2], middle)] for part in pair))

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
        for batch in batches:
            for row, end, texts in slices(batch.column(1)):
                columns = zip(*rearranged(texts, batch.column(0).slice(row, end - row).to_pylist()))
                arrays = [pa.array(column, kind) for column, kind in zip(columns, types)]
                yield pa.RecordBatch.from_arrays([*arrays[:-1], arrays[-1].cast(pa.string())], names=COLUMNS.replace(",", "").split()[::2])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(transform, COLUMNS)


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` of."""
    parts = F.split(output, "<[PSM]>")
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def fill_in_middle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rearrange half of the documents table, and hash each output and the text restored from it."""
    found = fill_in_middle(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
