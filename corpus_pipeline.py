"""From raw documents to token files for training, in five stages.

Each stage takes (spark, docs, data_dir) and returns what the next one reads;
between stages the documents are written to the shared folder as Parquet. All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm.decontamination import without_leaks
from hostlens.llm.mixing import mix
from hostlens.llm.native import written
from hostlens.llm.near_dedup import without_near_duplicates
from hostlens.llm.token_ids import encoded
from hostlens.llm.toxicity import without_toxic
from hostlens.sources.tables import table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the toxicity model accepts."""
    return without_toxic(docs, table(spark, data_dir, "labels"), table(spark, data_dir, "documents"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that contain no benchmark item."""
    return without_leaks(docs, table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of small sources up to the tempered weights; every document stays at least once."""
    return mix(docs).select(*docs.columns)


def write_token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the mixture as token files; returns what they hold for each document.

    Rows are shuffled by a hash of their place in ``docs``, so that copies of a document
    lie apart and every long stretch of the files has the weights of the mixture.
    """
    return encoded(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
                   order=F.xxhash64(F.monotonically_increasing_id()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("token ids", write_token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
