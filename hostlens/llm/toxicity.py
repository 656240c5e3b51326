"""Toxic documents and the spans that make them so.

Labels say only whether a document is toxic. Words and beginnings of words that
toxic documents of a sample have far more often than clean ones label its tokens,
so an insult counts with all its endings. A linear-chain conditional random field
learns to tag such tokens from the word, its beginnings and its neighbours. The most certain token of a text, weighed by how well such
certainty told toxic documents of the sample from clean ones, gives its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm.crf import ChainModel, fit
from hostlens.llm.native import written
from hostlens.llm.rolling import Texts, mix, slices
from hostlens.sources.tables import table

#: The model learns from at most this many labelled documents, none longer than this.
SAMPLE_DOCS, SAMPLE_CHARS = 2_000, 3_000
FEATURES = 1 << 17
#: Word beginnings of these lengths in characters are features, too; a shorter word is its own beginning.
BEGINNINGS = (4, 5, 6)
#: Non-letters at the ends of a word, which are not part of it.
_LETTER = np.ones(256, dtype=bool)
_LETTER[:128] = [chr(c).isalnum() for c in range(128)]


@dataclass
class ToxicityModel:
    """The token model, and slope and offset that turn a text's largest log-odds into a score."""

    tokens: ChainModel
    slope: float
    offset: float


def _tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words without outer punctuation, first words of texts, and hashes.

    Hashes have a row for the whole words and one for each length of their beginnings.
    """
    texts = texts.lowered()
    starts, ends, first = texts.words()
    letters = np.concatenate([[0], np.cumsum(_LETTER[texts.data])])
    at = np.flatnonzero(_LETTER[texts.data])
    some = letters[ends] > letters[starts]
    if len(at):
        starts = np.where(some, at[np.minimum(letters[starts], len(at) - 1)], starts)
        ends = np.where(some, at[np.maximum(letters[ends] - 1, 0)] + 1, ends)
    heads = np.append(np.flatnonzero((texts.data & 0xC0) != 0x80), len(texts.data))
    char = np.searchsorted(heads, starts)
    cuts = [np.minimum(ends, heads[np.minimum(char + size, len(heads) - 1)]) for size in BEGINNINGS]
    return starts, ends, first, np.stack([texts.hashes(starts, np.maximum(cut, starts)) for cut in (ends, *cuts)])


def _features(hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Feature numbers of each token: the word, the words before and after it, and its beginnings."""
    word = hashes[0]
    before = np.where(begins, np.uint64(1), np.roll(word, 1))
    after = np.where(np.roll(begins, -1), np.uint64(1), np.roll(word, -1))
    kinds = [word, mix(before + np.uint64(2)), mix(after + np.uint64(3)),
             *(mix(part + np.uint64(4 + k)) for k, part in enumerate(hashes[1:]))]
    return np.stack([(x % np.uint64(FEATURES)).astype(np.int64) for x in kinds], axis=1)


def _begins(first: np.ndarray, n: int) -> np.ndarray:
    begins = np.zeros(n, dtype=bool)
    begins[first[:-1][first[:-1] < first[1:]]] = True
    return begins


def _log_odds(model: ChainModel, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's likelihood of being toxic, and the largest log-odds of each text (-12 if it has no words)."""
    begins = _begins(first, hashes.shape[1])
    toxic = model.marginals(_features(hashes, begins), begins)[:, 1]
    odds = np.log(np.clip(toxic, 6e-6, 1) / np.clip(1 - toxic, 6e-6, 1))
    most = np.full(len(first) - 1, -12.0)
    filled = first[:-1] < first[1:]
    if filled.any():
        most[filled] = np.maximum.reduceat(odds, first[:-1][filled])
    return toxic, most


def _telling(parts: np.ndarray, before: np.ndarray, toxic: np.ndarray, n_toxic: int) -> np.ndarray:
    """Which tokens have a part (hash) that the tokens of toxic texts have far more often than others."""
    kinds, kind = np.unique(parts, return_inverse=True)
    # Near copies repeat a word behind the same neighbour, so a word counts once for each.
    uses = np.unique(mix(parts + mix(before + toxic)), return_index=True)[1]
    with_part, without = (np.bincount(kind[uses[toxic[uses] == k]], minlength=len(kinds)) for k in (1, 0))
    expected = (without + 0.5) * with_part.sum() / max(without.sum(), 1)
    return (with_part - 3 * np.sqrt(with_part) > np.maximum(3 * expected, 0.02 * n_toxic))[kind]


def learn(texts: list[str], toxic: list[int], share: float | None = None) -> ToxicityModel:
    """Learn from labelled texts; without toxic ones every score is the same small value.

    ``share`` says how many of all texts are toxic, where these were chosen by label.
    """
    label = np.array(toxic, dtype=bool)
    if not label.any() or label.all():
        chance = (label.sum() + 0.5) / (len(label) + 1)
        return ToxicityModel(fit(np.zeros((0, 3 + len(BEGINNINGS)), int), np.zeros(0, bool), np.zeros(0, int), FEATURES, 2),
                             0.0, float(np.log(chance / (1 - chance))))
    parts = [_tokens(part) for _, _, part in slices(pa.array(texts, pa.large_string()), 1 << 40)]
    _, _, first, hashes = parts[0]
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    begins = _begins(first, hashes.shape[1])
    before = np.where(begins, np.uint64(1), np.roll(hashes[0], 1))
    telling = np.any([_telling(part, before, label[owner], label.sum()) for part in hashes], axis=0)
    states = (telling & label[owner]).astype(int)
    model = fit(_features(hashes, begins), begins, states, FEATURES, 2)
    most = _log_odds(model, hashes, first)[1]
    weight = np.ones(len(label)) if share is None else np.where(label, share / label.mean(), (1 - share) / (1 - label.mean()))
    slope = offset = 0.0
    for _ in range(300):  # Newton steps of a logistic regression on one number
        p = 1 / (1 + np.exp(-(slope * most + offset)))
        w, error = weight * p * (1 - p) + 1e-6, weight * (label - p)
        hessian = np.array([[(w * most**2).sum() + 1, (w * most).sum()], [(w * most).sum(), w.sum() + 1e-3]])
        step = np.linalg.solve(hessian, [(error * most).sum() - slope, error.sum()])
        slope, offset = slope + step[0] / 2, offset + step[1] / 2
    return ToxicityModel(model, float(max(slope, 0)), float(offset))


def learn_from(docs: DataFrame, labels: DataFrame, learnable: Column | None = None,
               sample_docs: int = SAMPLE_DOCS, sample_chars: int = SAMPLE_CHARS) -> ToxicityModel:
    """Learn from a bounded sample of the labelled documents.

    ``labels`` has doc_id and toxic (0 or 1); ``learnable``, a condition on doc_id,
    says which may be used. Up to ``sample_docs`` distinct texts are taken in hash
    order, none longer than ``sample_chars``: half of them toxic and half clean, or
    more of one kind where the other has fewer.
    """
    chosen = labels.where("toxic IS NOT NULL" if learnable is None else learnable & F.col("toxic").isNotNull())
    short = docs.select("text", "doc_id", F.xxhash64("text").alias("order")).where(F.length("text").between(1, sample_chars))
    known = written(short.select("doc_id", "order").join(chosen.select("doc_id", "toxic"), "doc_id")
                    .groupBy("order").agg(F.max("toxic").alias("toxic")), "labelled-texts")
    clean, toxic = (known.where(F.col("toxic") == k).count() for k in (0, 1))
    half = sample_docs // 2
    picked = [known.where(F.col("toxic") == k).orderBy("order").limit(max(half, sample_docs - other))
              for k, other in ((0, toxic), (1, clean))]
    rows = (short.join(F.broadcast(picked[0].unionByName(picked[1])), "order").select("text", "toxic").distinct()
            .orderBy("text").collect())
    return learn([r.text for r in rows], [r.toxic for r in rows], toxic / max(clean + toxic, 1))


def scored(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with toxicity (0 to 1) and toxic_spans (start and end in characters) added.

    The whole text is scored. A null or empty text has the score of a text without
    any suspicious word, and no spans.
    """
    columns = [c for c in docs.columns if c not in ("toxicity", "toxic_spans")]
    out = docs.select(*columns, F.lit(None).cast("double").alias("toxicity"),
                      F.lit(None).cast("array<struct<start:int,end:int>>").alias("toxic_spans")).schema
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, texts in slices(batch.column(columns.index(text))):
                starts, ends, first, hashes = _tokens(texts)
                toxic, most = _log_odds(model.tokens, hashes, first)
                scores = 1 / (1 + np.exp(-(model.slope * most + model.offset)))
                letters = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
                found = np.flatnonzero(toxic >= 0.5)
                owner = np.searchsorted(first, found, side="right") - 1
                zero = letters[texts.offsets[owner]]
                spans = pa.StructArray.from_arrays(
                    [pa.array((letters[starts[found]] - zero).astype(np.int32)),
                     pa.array((letters[ends[found]] - zero).astype(np.int32))], fields=list(spans_type.value_type))
                offsets = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
                part = batch.slice(row, end - row)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(scores), pa.ListArray.from_arrays(pa.array(offsets), spans)],
                    names=[*columns, "toxicity", "toxic_spans"])

    return docs.select(*columns).mapInArrow(score, out)


def held_out(doc_id: Column, parts: int = 5, part: int = 0) -> Column:
    """Whether a document belongs to the part that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts == part


def without_toxic(docs: DataFrame, labels: DataFrame, labelled: DataFrame | None = None,
                  threshold: float = 0.5) -> DataFrame:
    """``docs`` without the documents that score at least ``threshold``; columns stay as they are.

    The model learns from the ``labelled`` documents, by default ``docs`` themselves.
    """
    model = learn_from(docs if labelled is None else labelled, labels, ~held_out(F.col("doc_id")))
    texts = docs.withColumn("__scored_text", F.col("text"))
    kept = scored(texts, model, "__scored_text").where(F.col("toxicity") < threshold)
    return kept.select(*docs.columns)


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted and the toxic spans.

    A fifth of the documents is held out from learning, to measure accuracy on.
    """
    docs = table(spark, data_dir, "documents")
    model = learn_from(docs, table(spark, data_dir, "labels"), ~held_out(F.col("doc_id")))
    return scored(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic_spans")
