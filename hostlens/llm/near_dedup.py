"""Near-duplicate documents: SetSketch bands find candidates, full sets decide.

1. Every text becomes its set of word shingles. Documents with the same set are
   one node from here on, so copies cost nothing further.
2. Nodes that share a band of register values are candidates. Each is tied to the
   smallest node of its band only; connected ties form a neighbourhood, which
   holds all candidates of its members, without a pair for each two of them.
3. Texts are brought together by neighbourhood and compared on their full sets.
   A large neighbourhood is cut into blocks. Each block also holds a few texts that
   all blocks of the neighbourhood share, through which a large group of near copies
   becomes one without comparing its blocks with each other. Only texts outside the
   neighbourhood's largest group then meet all other blocks.
4. Documents linked directly or through others form a component.

Every table here grows with the documents, and sizes of compressed files say little
about rows in memory. So all joins are merge joins: none gathers a side in one process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm.components import components
from hostlens.llm.native import filled, written
from hostlens.llm.rolling import Texts, distinct, mix, shingles, slices
from hostlens.llm.setsketch import bands, plausible, registers
from hostlens.sources.tables import table

#: Registers per band. Of sets with similarity 0.8, one pair in 100,000 shares none of the 32 bands.
BAND_ROWS = 4
#: Texts of a block, and their bytes.
BLOCK_TEXTS, BLOCK_BYTES = 1024, 4 << 20
#: One text in this many of a block's size is shared by all blocks.
SHARED_PART = 8
#: Values in more sets than this are counted by a matrix product.
FEW_OWNERS = 8


def _sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.lowered()
    starts, ends, first = texts.words()
    return distinct(*shingles(texts.hashes(starts, ends), first, size), len(texts))


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def sketched(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_bytes, n_shingles, a 128-bit digest of the shingle set and its band keys."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, texts in slices(batch.column(1)):
                values, bounds = _sets(texts, size)
                keys = bands(registers(values, bounds), BAND_ROWS)
                digest = np.stack([_sums(mix(values), bounds), _sums(mix(values ^ np.uint64(0xABCDEF)), bounds)], axis=1)
                offsets = pa.array(np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, end - row), pa.array(texts.lengths), pa.array(np.diff(bounds)),
                    pa.array([x.tobytes() for x in digest], pa.binary()),
                    pa.ListArray.from_arrays(offsets, pa.array(keys.ravel().view(np.int64)))],
                    names=["doc_id", "n_bytes", "n_shingles", "digest", "bands"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(
        sketch, "doc_id long, n_bytes long, n_shingles long, digest binary, bands array<long>")


def _neighbourhoods(nodes: DataFrame) -> DataFrame:
    """node and neighbourhood of every node that shares a band with another."""
    keyed = nodes.select("node", F.explode("bands").alias("band"))
    leaders = keyed.groupBy("band").agg(F.min("node").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1")
    ties = keyed.join(leaders.select("band", "leader").hint("merge"), "band").where("node <> leader")
    return components(ties.select(F.col("leader").alias("a"), F.col("node").alias("b")))


def _blocks(texts: int) -> Column:
    """How many blocks the texts of a group of rows fill."""
    return F.greatest(F.ceil(F.count(F.lit(1)) / texts), F.ceil(F.sum("n_bytes") / BLOCK_BYTES))


def _own_cells(near: DataFrame) -> DataFrame:
    """node and cell: each text in its own block, and the shared texts of a neighbourhood in all its blocks."""
    own = F.pmod(F.xxhash64("node"), "n_blocks")
    shared = F.pmod(F.xxhash64("node", F.lit("shared")), F.col("n_blocks") * SHARED_PART) == 0
    return near.select("node", "component", F.explode(
        F.when(shared, F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)).otherwise(F.array(own))).alias("block")
    ).select("node", F.xxhash64("component", "block").alias("cell"))


def _other_cells(near: DataFrame, block_texts: int) -> DataFrame:
    """node and cell for each pair of blocks, but for pairs within the largest group of a neighbourhood.

    ``near`` has node, component, n_bytes and group (null for a text without links so far).
    """
    near = near.withColumn("group", F.coalesce("group", "node"))
    main = near.groupBy("component", "group").agg(F.count(F.lit(1)).alias("n")).groupBy("component").agg(
        F.max_by("group", F.struct("n", "group")).alias("main"))
    near = near.join(main.hint("merge"), "component").withColumn("inside", F.col("group") == F.col("main"))
    blocks = near.groupBy("component", "inside").agg(_blocks(block_texts).alias("n"))
    blocks = blocks.groupBy("component").agg(
        F.max(F.when(~F.col("inside"), F.col("n"))).alias("outer"), F.max(F.when(F.col("inside"), F.col("n"))).alias("inner"))
    block = F.when(F.col("inside"), F.col("outer") + F.pmod(F.xxhash64("node"), "inner")).otherwise(
        F.pmod(F.xxhash64("node"), "outer"))
    last = F.when(F.col("inside"), F.col("outer") - 1).otherwise(F.col("outer") + F.col("inner") - 1)
    return near.join(blocks.where("outer IS NOT NULL").hint("merge"), "component").select(
        "node", "component", block.alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("other")
    ).select("node", F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")).alias("cell"))


def _shared(members: list[np.ndarray]) -> np.ndarray:
    """How many values each two sets share, as a matrix."""
    values = np.concatenate(members)
    owner = np.repeat(np.arange(len(members)), [len(m) for m in members])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    begins = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    owners = np.diff(np.append(begins, len(values)))
    total = np.zeros((len(members), len(members)), dtype=np.float32)
    # A value that few sets have adds its pairs one by one, the others as a matrix product.
    for apart in range(1, FEW_OWNERS):
        few = begins[(owners > apart) & (owners <= FEW_OWNERS)]
        left = owners[(owners > apart) & (owners <= FEW_OWNERS)] - apart
        first = np.repeat(few, left) + np.arange(left.sum()) - np.repeat(np.cumsum(left) - left, left)
        total += np.bincount(owner[first] * len(members) + owner[first + apart],
                             minlength=total.size).reshape(total.shape)
    total += total.T
    many = np.flatnonzero(owners > FEW_OWNERS)
    for k in range(0, len(many), 4096):
        part = many[k : k + 4096]
        rows = np.repeat(begins[part], owners[part]) + np.arange(owners[part].sum()) - np.repeat(
            np.cumsum(owners[part]) - owners[part], owners[part])
        has = np.zeros((len(members), len(part)), dtype=np.float32)
        has[owner[rows], np.repeat(np.arange(len(part)), owners[part])] = 1
        total += has @ has.T
    return total


def _linked(members: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links between sets with at least this similarity: enough to connect all that are connected."""
    sizes = np.array([len(m) for m in members])
    sketches = registers(np.concatenate(members), np.concatenate([[0], np.cumsum(sizes)]))
    hopeful = np.zeros(len(members), dtype=bool)
    for k in range(len(members) - 1):
        near = np.arange(k + 1, len(members))
        near = near[~hopeful[near]] if hopeful[k] else near
        if len(near):
            near = near[plausible(sketches[near], sketches[[k]], sizes[near], sizes[[k]], percent / 100)]
            hopeful[near] = True
            hopeful[k] |= len(near) > 0
    rows = np.flatnonzero(hopeful)
    if not len(rows):
        return
    both, sizes = _shared([members[k] for k in rows]).astype(np.int64), sizes[rows]
    alike = 100 * both >= percent * (sizes[:, None] + sizes - both)
    waiting = np.ones(len(rows), dtype=bool)
    for start in range(len(rows)):
        reached = [start] if waiting[start] else []
        waiting[start] = False
        while reached:
            at = reached.pop()
            new = np.flatnonzero(alike[at] & waiting)
            waiting[new] = False
            reached.extend(new)
            yield from ((int(rows[at]), int(rows[k])) for k in new)


def similar_documents(docs: DataFrame, size: int = 5, similarity_percent: int = 80,
                      block_texts: int = BLOCK_TEXTS) -> DataFrame:
    """The group of near-duplicates of each document.

    ``docs`` has doc_id and text; A-Z counts as lower case and blanks only separate
    words. Two documents are linked if their sets of ``size``-word shingles have at
    least ``similarity_percent`` of their union in common. A text with fewer words
    is one shingle; a text without words, or null, has none and no links. A null
    doc_id gives its group as component but is never kept unless alone. An empty table gives
    no rows.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable by
    links) and kept (whether it is the document itself).
    """
    sketches = written(sketched(docs, size), "shingle-sketches")
    nodes = written(
        sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("digest")
        .agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"), F.max("n_bytes").alias("n_bytes")),
        "shingle-sets")
    near = written(_neighbourhoods(nodes).join(nodes.select("node", "n_bytes").hint("merge"), "node"), "neighbourhoods")
    # Only texts with a candidate are compared, once or twice; the others are shuffled just here.
    texts = written(docs.select(F.col("doc_id").cast("long").alias("node"), filled(F.col("text")).alias("text")).join(
        near.select("node").hint("merge"), "node", "left_semi"), "candidate-texts")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("node").sort_values("node")
        members = [m for _, _, part in slices(pa.array(rows["text"], pa.large_string()))
                   for values, bounds in [_sets(part, size)]
                   for m in np.split(values, bounds[1:-1])]
        ids = rows["node"].to_numpy()
        found = list(_linked(members, similarity_percent))
        return pd.DataFrame([(ids[a], ids[b]) for a, b in found], columns=["a", "b"], dtype="int64")

    def links(cells: DataFrame) -> DataFrame:
        return texts.join(cells.hint("merge"), "node").groupBy("cell").applyInPandas(compare, "a long, b long")

    blocks = near.groupBy("component").agg(_blocks(block_texts).alias("n_blocks"))
    near = written(near.join(blocks.hint("merge"), "component"), "neighbourhood-blocks")
    found = written(links(_own_cells(near)), "links-in-blocks")
    groups = written(components(found), "near-duplicates")
    large = near.where("n_blocks > 1").drop("n_blocks")
    if not large.isEmpty():
        rest = _other_cells(large.join(groups.withColumnRenamed("component", "group").hint("merge"), "node", "left"), block_texts)
        groups = written(components(found.unionByName(links(rest))), "near-duplicates")
    members = nodes.join(groups.hint("merge"), "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    return (
        sketches.join(members.hint("merge"), "digest", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
    )


def without_near_duplicates(docs: DataFrame, size: int = 5, similarity_percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group; columns stay as they are.

    The document with the smallest doc_id stays, with its row as often as it is repeated.
    Documents without words, and rows without a doc_id, stay.
    """
    dropped = written(similar_documents(docs, size, similarity_percent).where("NOT kept AND doc_id IS NOT NULL")
                      .select(F.col("doc_id").alias("__dropped")).distinct(), "near-duplicates-dropped")
    return docs.join(dropped.hint("merge"), docs["doc_id"] == dropped["__dropped"], "left_anti")


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicates among the documents: three-word shingles, a similarity of at least 0.85."""
    return similar_documents(table(spark, data_dir, "documents"), size=3, similarity_percent=85)
