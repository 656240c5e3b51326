"""Documents packed into training sequences of a fixed length.

Each task packs its own documents, one after the other. A document first fills
whole sequences; what is left goes where it keeps the open sequences most varied
in how full they are, so that later documents find a place that fits (the
sum-of-squares rule). Only sequences still open at the end are cut anew.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm.encoding import text_slices, word_encoder
from hostlens.sources.tables import table

LENGTH = 2048
END_ID = 1
#: Open sequences that a task keeps; beyond that it closes them by cutting documents anew.
MOST_OPEN = 1024
#: Text bytes that are encoded at once.
SLICE_BYTES = 1 << 20

PIECES = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


class Piece(NamedTuple):
    """Ids of one document from its token ``start`` on, four bytes each."""

    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def size(self) -> int:
        return len(self.ids) // 4

    def cut(self, begin: int, end: int) -> Piece:
        return self._replace(start=self.start + begin, ids=self.ids[4 * begin : 4 * end])


class Packer:
    """Sequences of at most ``length`` tokens, filled document by document.

    ``levels[h]`` counts the open sequences that hold ``h`` tokens. A new piece goes
    to the level where the sum of squares of these counts ends lowest; among equals,
    to the fullest. :meth:`add` and :meth:`close` return finished sequences as lists of pieces.
    """

    def __init__(self, length: int = LENGTH, most_open: int = MOST_OPEN) -> None:
        self.length, self.most_open = length, most_open
        self.levels = np.zeros(length + 1, dtype=np.int64)
        self._open: dict[int, list[list[Piece]]] = {}

    def add(self, document: Piece) -> list[list[Piece]]:
        whole = document.size // self.length * self.length
        done = [[document.cut(k, k + self.length)] for k in range(0, whole, self.length)]
        if whole == document.size:
            return done
        rest = document.cut(whole, document.size)
        level = self._best_level(rest.size)
        sequence = self._take(level) if level else []
        sequence.append(rest)
        if level + rest.size == self.length:
            return [*done, sequence]
        self._put(level + rest.size, sequence)
        if self.levels.sum() > self.most_open:
            done += self._cut_anew()
        return done

    def _best_level(self, size: int) -> int:
        """The level to put ``size`` tokens on; 0 starts a new sequence."""
        before = self.levels[: self.length - size + 1]
        after = self.levels[size:].copy()
        after[-1] = 0
        # One sequence fewer on the old level and one more on the new one; full ones no longer count.
        change = 2 * after - 2 * before + 2
        change[-1] -= 1
        change[0] -= 1
        allowed = before > 0
        allowed[0] = True
        levels = np.flatnonzero(allowed)
        return int(levels[::-1][np.argmin(change[levels][::-1])])

    def _take(self, level: int) -> list[Piece]:
        self.levels[level] -= 1
        return self._open[level].pop()

    def _put(self, level: int, sequence: list[Piece]) -> None:
        self.levels[level] += 1
        self._open.setdefault(level, []).append(sequence)

    def _cut_anew(self) -> list[list[Piece]]:
        """Move pieces between open sequences until all but one are full, cutting one document at each end."""
        done, sequence, room = [], [], self.length
        for level in np.flatnonzero(self.levels)[::-1].tolist():
            while self.levels[level]:
                for piece in self._take(level):
                    while piece.size >= room:
                        sequence.append(piece.cut(0, room))
                        done.append(sequence)
                        piece, sequence, room = piece.cut(room, piece.size), [], self.length
                    if piece.size:
                        sequence.append(piece)
                        room -= piece.size
        if sequence:
            self._put(self.length - room, sequence)
        return done

    def close(self) -> list[list[Piece]]:
        """The remaining sequences. The last one is cut into lengths that are powers of two, which need no padding."""
        done = self._cut_anew()
        left = [piece for level in np.flatnonzero(self.levels).tolist() for piece in self._take(level)]
        size = sum(piece.size for piece in left)
        while size:
            room, sequence = 1 << (size.bit_length() - 1), []
            size -= room
            while room:
                piece = left.pop(0)
                sequence.append(piece.cut(0, min(room, piece.size)))
                if piece.size > room:
                    left.insert(0, piece.cut(room, piece.size))
                room -= sequence[-1].size
            done.append(sequence)
        return done


def packed(docs: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """The pieces of ``docs`` (doc_id, text) in sequences of at most ``length`` tokens.

    ``tokenizer`` is a file of the tokenizers library that every executor can read;
    ``end_id`` ends each document. Returns one row per piece: doc_id, start (ids of its
    document before it), ids (little-endian 32-bit integers), doc_tokens, sequence_id
    and offset there. Sequences shorter than ``length`` have a power of two as length,
    at most one of each per partition. A null text is empty and gives just the end id;
    rows with equal or null doc_ids are packed one by one, an empty table gives no
    rows, and other columns are ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, packer = word_encoder(tokenizer), Packer(length)
        end = np.array([end_id], dtype="<u4").tobytes()
        next_id = TaskContext.get().partitionId() << 40

        def rows(sequences: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal next_id
            pieces, sequence_ids, offsets = [], [], []
            for sequence in sequences:
                offset = 0
                for piece in sequence:
                    pieces.append(piece)
                    sequence_ids.append(next_id)
                    offsets.append(offset)
                    offset += piece.size
                next_id += 1
            doc_ids, starts, ids, totals = zip(*pieces) if pieces else ([],) * 4
            return pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(ids, pa.binary()),
                 pa.array(totals, pa.int64()), pa.array(sequence_ids, pa.int64()), pa.array(offsets, pa.int64())],
                names=["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for row, texts in text_slices(batch.column(1), SLICE_BYTES):
                done = []
                for doc_id, ids in zip(batch.column(0).slice(row, len(texts)).to_pylist(), encoder.encode(texts)):
                    ids += end
                    done += packer.add(Piece(doc_id, 0, ids, len(ids) // 4))
                yield rows(done)
        yield rows(packer.close())

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES)


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents table, with the lower-casing word tokenizer in $TOKENIZER_DIR, and describe each piece.

    Returns doc_id, start, length, ids_crc32 (crc32 of its ids), doc_tokens, sequence_id and offset.
    """
    pieces = packed(table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
