"""Secrets in documents: fixed patterns, and spans that a token model adds.

Patterns find assignments to a telling name, access keys and long hexadecimal
runs. A linear-chain conditional random field learns from them what a secret looks
like from the shape of the token, its neighbours and the document around it, and
tags tokens as beginning, inside or outside of one. So it also finds secrets that
stand without a telling name or are no plain hexadecimal number.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm.crf import ChainModel, fit
from hostlens.llm.native import filled, sampled
from hostlens.llm.rolling import Texts, mix, slices
from hostlens.sources.tables import table

#: Kinds of spans in the order in which equal starts are listed; the model adds "tagged".
KINDS = ("assign", "access", "hex", "tagged")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
SAMPLE_DOCS, SAMPLE_CHARS = 1_000, 6_000
FEATURES = 1 << 16
OUTSIDE, BEGIN, INSIDE = 0, 1, 2


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of each pattern match, in order; kind counts from 0 as in KINDS."""
    found = []
    if ":" in text or "=" in text:
        # A match with a short value still uses up its text.
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


_CLASS = np.full(256, 4)
_CLASS[ord("0") : ord("9") + 1], _CLASS[ord("a") : ord("z") + 1], _CLASS[ord("A") : ord("Z") + 1] = 0, 1, 2
_CLASS[[ord(c) for c in "\"'`,;.:!?()[]{}<>"]] = 3


def _tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of tokens, first tokens of texts, which of them begin a text, and their features."""
    starts, ends, first = texts.words()
    kinds = _CLASS[texts.data]
    counts = []
    for kind in range(5):
        total = np.zeros(len(kinds) + 1, dtype=np.int32)
        np.cumsum(kinds == kind, out=total[1:])
        counts.append(total[ends] - total[starts])
    digits, lower, upper, marks, other = counts
    length = np.maximum(ends - starts - marks, 1)
    # The shape: length, share of digits, and which kinds of characters occur.
    shape = np.minimum(np.log2(length) * 2, 15).astype(np.uint64)
    shape = shape * np.uint64(8) + (digits * 7 // length).clip(0, 7).astype(np.uint64)
    for some in (lower, upper, marks, other):
        shape = shape * np.uint64(2) + (some > 0)
    begins = np.zeros(len(starts), dtype=bool)
    begins[first[:-1][first[:-1] < first[1:]]] = True
    word = texts.hashes(starts, ends)
    before = np.where(begins, np.uint64(0), np.roll(word, 1))
    shape_before = np.where(begins, np.uint64(0), np.roll(shape, 1) + np.uint64(1))
    # The document: how many of its tokens have digits.
    with_digits = np.concatenate([[0], np.cumsum(digits > 0)])
    n = np.maximum(np.diff(first), 1)
    share = np.repeat((with_digits[first[1:]] - with_digits[first[:-1]]) * 10 // n, np.diff(first)).astype(np.uint64)
    kinds = [shape, before, shape * np.uint64(1 << 16) + shape_before, shape * np.uint64(16) + share]
    features = np.stack([(mix(x + np.uint64(k << 40)) % np.uint64(FEATURES)).astype(np.int64)
                         for k, x in enumerate(kinds, 1)], axis=1)
    return starts, ends, first, begins, features


def _characters(texts: Texts) -> np.ndarray:
    """How many characters begin before each byte."""
    return np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])


def learn(texts: list[str]) -> ChainModel:
    """Learn the tagging from texts in which patterns mark the secrets."""
    forbidden = np.zeros((3, 3), dtype=bool)
    forbidden[OUTSIDE, INSIDE] = True
    feats, firsts, states = [np.zeros((0, 4), int)], [np.zeros(0, bool)], [np.zeros(0, int)]
    row = 0
    for _, _, part in slices(pa.array(texts, pa.large_string())):
        starts, ends, first, begins, features = _tokens(part)
        place, state = _characters(part), np.zeros(len(starts), dtype=int)
        for k in range(len(part)):
            own = slice(first[k], first[k + 1])
            at, to = place[starts[own]] - place[part.offsets[k]], place[ends[own]] - place[part.offsets[k]]
            for begin, _, end in pattern_spans(texts[row]):
                inside = np.flatnonzero((to > begin) & (at < end)) + first[k]
                state[inside], state[inside[:1]] = INSIDE, BEGIN
            row += 1
        feats.append(features), firsts.append(begins), states.append(state)
    model = fit(np.concatenate(feats), np.concatenate(firsts), np.concatenate(states), FEATURES, 3, forbidden=forbidden)
    model.start[INSIDE] = -30.0
    return model


def learn_from(docs: DataFrame, sample_docs: int = SAMPLE_DOCS, sample_chars: int = SAMPLE_CHARS) -> ChainModel:
    """Learn from up to ``sample_docs`` distinct texts with and as many without a pattern, in hash order."""
    marked = F.col("text").rlike(r"(?i)(password|passwd|secret|token|api_?key).{0,6}[:=]|AKIA[A-Z0-9]{12}|[0-9a-f]{32}")
    rows = docs.where(F.length("text").between(1, sample_chars)).select("text")
    return learn([r.text for kind in (marked, ~marked) for r in
                  sampled(rows.where(kind), sample_docs).distinct().orderBy("text").collect()])


def secret_spans(docs: DataFrame, model: ChainModel) -> DataFrame:
    """doc_id and all spans of each document, as an array of kind, start and end in characters.

    Pattern matches are always there; tagged spans are added where they touch none.
    A null or empty text has no spans, and repeated rows are each reported.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, texts in slices(batch.column(1)):
                starts, ends, first, begins, features = _tokens(texts)
                tags = model.decode(features, begins)
                tagged = np.flatnonzero(tags == BEGIN)
                # A span ends where the next token is not inside of it.
                stops = np.flatnonzero((tags != OUTSIDE) & (np.append(tags[1:], OUTSIDE) != INSIDE))
                last = stops[np.searchsorted(stops, tagged)] if len(tagged) else tagged
                owner = np.searchsorted(first, tagged, side="right") - 1
                place = _characters(texts)
                zero = place[texts.offsets[owner]]
                added: dict[int, list] = {}
                for k, a, b in zip(owner.tolist(), (place[starts[tagged]] - zero).tolist(), (place[ends[last]] - zero).tolist()):
                    added.setdefault(k, []).append((a, 3, b))
                out = []
                for k, text in enumerate(batch.column(1).slice(row, end - row).to_pylist()):
                    spans = pattern_spans(text)
                    spans += [x for x in added.get(k, ()) if all(x[2] <= a or b <= x[0] for a, _, b in spans)]
                    out.append([{"kind": KINDS[kind], "start": a, "end": b} for a, kind, b in sorted(spans)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), pa.array(out, pa.list_(span))], names=["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), filled(F.col("text")).alias("text")).mapInArrow(
        find, "doc_id long, spans array<struct<kind:string,start:int,end:int>>")


def secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: matches per pattern, a digest of them, and all spans as kind:start:end."""
    docs = table(spark, data_dir, "documents")
    written_out = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return secret_spans(docs, learn_from(docs)).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(written_out(F.filter("spans", lambda s: s["kind"] != "tagged")), 256).alias("base_sha256"),
        written_out(F.col("spans")).alias("spans"))
