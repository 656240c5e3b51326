"""Alignment of two tokenizers: which of their tokens cover the same bytes.

Both tokenizers end a token before a blank that follows a visible character, so
texts are aligned word by word and each distinct word once per task. Counts of
linked ids over all documents come back to the documents by blocks: a block names
each pair of ids once, however many of its documents hold it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm.encoding import parts, text_slices
from hostlens.llm.native import written
from hostlens.sources.tables import table

#: A word with the blanks before it. Only a space ends a word: one tokenizer joins other blanks with their neighbours.
WORD = re.compile(r"\s*\S+(?:[^\S ]\s*\S+)*(?:\s+\Z)?|\s+")
_CUT = re.compile(r"(?<=\S) ")
#: Distinct words whose alignment a process remembers. Common ones come early, so later ones are not kept.
REMEMBERED = 200_000
#: Text bytes per block.
BLOCK_BYTES = 1 << 21
#: Words that are aligned as one text.
_TOGETHER = 256

BLOCKS = ("block long, documents array<struct<doc_id long, n_a long, n_b long, n_groups long, groups string, "
          "links array<int>, times array<int>>>, pairs array<struct<a int, b int, documents long>>")


def _byte_alphabet() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: itself if printable, else the next letter from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Aligner:
    """Aligns texts by a byte-level tokenizer (a) and a sentencepiece model with byte fallback (b)."""

    def __init__(self, byte_level: str, pieces: str) -> None:
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a, self._b = Tokenizer.from_file(byte_level), SentencePieceProcessor(model_file=pieces)
        self._a.encode_special_tokens = True
        letters = _byte_alphabet()
        special = {t.content for t in self._a.get_added_tokens_decoder().values()}
        self._a_bytes = {k: token.encode() if token in special else bytes(letters[c] for c in token)
                         for token, k in self._a.get_vocab().items()}
        self._b_bytes = {k: bytes([int(piece[3:5], 16)]) if self._b.is_byte(k) else piece.replace("▁", " ").encode()
                         for k, piece in enumerate(self._b.id_to_piece(list(range(self._b.get_piece_size()))))}
        self._known: dict[str, int] = {}
        self._groups: list[str] = []
        #: Per word: tokens of a and of b, groups, and whether both give back its bytes.
        self._sizes = np.zeros((0, 4), dtype=np.int64)
        #: Linked ids of all words behind each other (a in the upper half), and where each word's begin.
        self._pairs, self._first = np.zeros(0, dtype=np.int64), np.zeros(1, dtype=np.int64)

    def _token_ends(self, text: str) -> tuple[list, np.ndarray, list, np.ndarray] | None:
        """Ids and byte ends of both tokenizers' tokens in ``text``, which starts with a space; None if one changes its bytes."""
        raw = text.encode()
        encoding, proto = self._a.encode(text, add_special_tokens=False), self._b.encode(text[1:], return_type="proto")
        a_ids, b_ids = encoding.ids, [piece.id for piece in proto.pieces]
        a_bytes, b_bytes = [self._a_bytes[k] for k in a_ids], [self._b_bytes[k] for k in b_ids]
        if b"".join(a_bytes) != raw or b"".join(b_bytes) != raw:
            return None
        if len(raw) == len(text):
            # One byte per character: the tokenizers' own spans are exact. Those of b lack the first space.
            return a_ids, np.array([end for _, end in encoding.offsets]), b_ids, np.array([piece.end for piece in proto.pieces]) + 1
        # Tokens that share a character have the same span or an empty one; their bytes tell where each ends.
        return a_ids, np.cumsum([len(x) for x in a_bytes]), b_ids, np.cumsum([len(x) for x in b_bytes])

    def _learn(self, words: list[str]) -> None:
        groups, sizes, pairs, counts = [], [], [], []
        # Blanks at the end of a word would join with those of the next.
        closed = [word for word in words if not word[-1].isspace()]
        todo = [[word] for word in words if word[-1].isspace()]
        todo += [closed[k : k + _TOGETHER] for k in range(0, len(closed), _TOGETHER)]
        order = []
        while todo:
            together = todo.pop()
            found = self._token_ends("".join(together))
            if found is None and len(together) > 1:
                todo += [[word] for word in together]
                continue
            order += together
            if found is None:
                groups.append("")
                sizes.append([[0, 0, 0, 0]])
                counts.append([0])
                continue
            a_ids, a_ends, b_ids, b_ends = found
            word_ends = np.cumsum([len(word.encode()) for word in together])
            shared = a_ends[np.isin(a_ends, b_ends)]
            # Between two neighbouring ends lies a stretch that one token of each covers.
            ends = np.union1d(a_ends, b_ends)
            a, b = np.array(a_ids)[np.searchsorted(a_ends, ends)], np.array(b_ids)[np.searchsorted(b_ends, ends)]
            pairs.append(a.astype(np.int64) << 32 | b)
            bounds = [np.searchsorted(x, word_ends, side="right") for x in (a_ends, b_ends, shared, ends)]
            sizes.append(np.column_stack([*(np.diff(x, prepend=0) for x in bounds[:3]), np.ones(len(together), dtype=np.int64)]))
            counts.append(np.diff(bounds[3], prepend=0))
            # Groups as text: the ids of a and then those of b, each with what stands behind it.
            part = np.concatenate([2 * np.searchsorted(shared, a_ends), 2 * np.searchsorted(shared, b_ends) + 1])
            place = np.argsort(part, kind="stable")
            part = part[place]
            marks = np.where(part == np.append(part[1:], -1), 0, 1 + part % 2)
            written_ids = [f"{k}{',|;'[mark]}" for k, mark in zip(np.array(a_ids + b_ids)[place].tolist(), marks.tolist())]
            cuts = [0, *(bounds[0] + bounds[1]).tolist()]
            groups += ["".join(written_ids[i:j])[:-1] for i, j in zip(cuts, cuts[1:])]
        self._known.update(zip(order, range(len(self._groups), len(self._groups) + len(order))))
        self._groups += groups
        self._sizes = np.concatenate([self._sizes, *sizes])
        self._pairs = np.concatenate([self._pairs, *pairs])
        self._first = np.concatenate([self._first, self._first[-1] + np.cumsum(np.concatenate(counts))])

    def _forget(self, after: int) -> None:
        """Forget all words but the first ``after``."""
        for word in list(self._known)[after:]:
            del self._known[word]
        del self._groups[after:]
        self._sizes, self._first = self._sizes[:after], self._first[: after + 1]
        self._pairs = self._pairs[: self._first[-1]]

    def _words(self, texts: list[str]) -> list[list[int]]:
        """The place of each text's words in what is known."""
        words = [WORD.findall(text) for text in texts]
        new = set().union(*words).difference(self._known)
        if new:
            self._learn(sorted(new))
        return [list(map(self._known.__getitem__, w)) for w in words]

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Align ``texts``.

        Returns per text its tokens of a and of b and its groups, and the groups as
        text; then the distinct linked ids of all texts, ascending; and for each text
        and distinct pair in it, ordered by both, the text, the pair's place there
        and how often the text links it.
        """
        before = len(self._groups)
        known = self._words([" " + text if text else "" for text in texts]) if len(texts) != 1 else [
            [k for part in parts(" " + texts[0] if texts[0] else "", _CUT) for k in self._words([part])[0]]]
        known = [k if self._sizes[k, 3].all() else [] for k in known]
        lengths = np.array([len(k) for k in known])
        word, owner = np.array([w for k in known for w in k], dtype=np.int64), np.repeat(np.arange(len(texts)), lengths)
        totals = np.zeros((len(texts), 3), dtype=np.int64)
        np.add.at(totals, owner, self._sizes[word, :3])
        groups = [";".join(map(self._groups.__getitem__, k)) for k in known]
        counts = self._first[word + 1] - self._first[word]
        at = np.arange(int(counts.sum())) + np.repeat(self._first[word] - (np.cumsum(counts) - counts), counts)
        pairs, place = np.unique(self._pairs[at], return_inverse=True)
        if before >= REMEMBERED:
            self._forget(before)
        held, times = np.unique(np.repeat(owner, counts) * max(len(pairs), 1) + place, return_counts=True)
        return totals, groups, pairs, held // max(len(pairs), 1), held % max(len(pairs), 1), times


@cache
def aligner_of(byte_level: str, pieces: str) -> Aligner:
    """The aligner of this process, which tasks share one after the other."""
    return Aligner(byte_level, pieces)


def _lists(values: pa.Array, sizes: np.ndarray) -> pa.Array:
    """``values`` cut into lists of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), values)


def aligned_blocks(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Align the whole texts of ``docs`` (doc_id, text), and return them in blocks of neighbouring documents.

    ``byte_level`` is a file of the tokenizers library and ``pieces`` a sentencepiece
    model, which every executor can read. ``documents`` has per document doc_id, n_a
    and n_b (tokens), n_groups, groups (ids between common ends, as ``a1,a2|b1;a3|b2``),
    and links and times: which of the block's ``pairs`` of ids it links, and how often.
    ``pairs`` also counts the block's documents that hold each.

    A text starts with a space for both tokenizers. Texts that are null or empty, or
    whose bytes a tokenizer changes, have no tokens. Rows with equal or null doc_ids
    are aligned one by one, an empty table gives no blocks, and other columns are ignored.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        aligner, block = aligner_of(byte_level, pieces), TaskContext.get().partitionId() << 32
        for batch in batches:
            for row, texts in text_slices(batch.column(1), BLOCK_BYTES):
                totals, groups, pairs, owner, link, times = aligner.align(texts)
                links = np.bincount(owner, minlength=len(texts))
                documents = pa.StructArray.from_arrays(
                    [batch.column(0).slice(row, len(texts)), *(pa.array(x) for x in totals.T.copy()), pa.array(groups, pa.string()),
                     _lists(pa.array(link, pa.int32()), links), _lists(pa.array(times, pa.int32()), links)],
                    names=["doc_id", "n_a", "n_b", "n_groups", "groups", "links", "times"])
                held = pa.StructArray.from_arrays(
                    [pa.array(pairs >> 32, pa.int32()), pa.array(pairs & 0xFFFFFFFF, pa.int32()),
                     pa.array(np.bincount(link, minlength=len(pairs)))], names=["a", "b", "documents"])
                yield pa.RecordBatch.from_arrays([pa.array([block]), _lists(documents, [len(texts)]), _lists(held, [len(pairs)])],
                                                 names=["block", "documents", "pairs"])
                block += 1

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, BLOCKS)


def link_counts(blocks: DataFrame) -> DataFrame:
    """For each linked pair of ids a and b: how many documents hold it, and whether no other b has more with this a."""
    counts = blocks.select(F.inline("pairs")).groupBy("a", "b").agg(F.sum("documents").alias("documents"))
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    return counts.join(most, "a").select("a", "b", "documents", (F.col("documents") == F.col("most")).alias("best"))


def with_link_counts(blocks: DataFrame) -> DataFrame:
    """One row per document of ``blocks``, without links and times.

    Adds n_links, n_best (links to the b that most documents link with this a) and
    count_sum (documents that hold the linked pair, added up over all links).
    """
    wanted = blocks.select("block", F.posexplode("pairs")).select("block", "pos", "col.a", "col.b")
    counts = (wanted.join(link_counts(blocks), ["a", "b"]).groupBy("block")
              .agg(F.sort_array(F.collect_list(F.struct("pos", "documents", F.col("best").cast("long").alias("best")))).alias("counts"))
              .select("block", F.col("counts.documents").alias("counts"), F.col("counts.best").alias("best")))

    def total(values, document):
        weighted = F.zip_with(document["links"], document["times"], lambda link, times: F.get(values, link) * times)
        return F.aggregate(weighted, F.lit(0).cast("long"), lambda x, y: x + y)

    summed = F.transform("documents", lambda d: d.dropFields("links", "times").withField(
        "n_links", F.aggregate(d["times"], F.lit(0).cast("long"), lambda x, y: x + y)).withField(
        "n_best", total(F.col("best"), d)).withField("count_sum", total(F.col("counts"), d)))
    return blocks.join(counts, "block", "left").select(F.inline(summed))


def token_alignment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the documents table by two tokenizers in $TOKENIZER_DIR, and summarise each document's groups and links."""
    folder = os.environ["TOKENIZER_DIR"]
    blocks = aligned_blocks(table(spark, data_dir, "documents"),
                            os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    # The groups are several times as long as the texts; only their hashes are kept.
    hashed = F.transform("documents", lambda d: d.withField(
        "groups", F.when(d["groups"] == "", "").otherwise(F.sha2(d["groups"], 256))))
    blocks = written(blocks.withColumn("documents", hashed), "alignment")
    return with_link_counts(blocks).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                                           F.col("groups").alias("groups_sha256"))
