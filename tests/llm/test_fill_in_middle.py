"""Rearranged documents against a plain statement of the rule, and the rank index against its offsets."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from hostlens.llm.fill_in_middle import fill_in_middle, restored
from hostlens.llm.rank_index import RankIndex


@pytest.mark.parametrize("error", [0, 3, 127])
def test_index_returns_every_offset_within_its_error(error):
    rng = np.random.default_rng(1)
    for offsets in (np.zeros(0, int), np.array([7]), np.zeros(500, int), np.cumsum(rng.integers(0, 9, 3000)),
                    np.cumsum(rng.integers(0, 9, 3000) ** 6), np.arange(5000) * 4 + 10**12):
        index = RankIndex(offsets, error)
        ranks = rng.integers(0, max(len(offsets), 1), 2 * len(offsets))
        assert len(index) == len(offsets) and (index[ranks] == offsets[ranks]).all()
        assert not len(offsets) or np.abs(index.residuals.astype(int)).max() <= error
    assert len(RankIndex(np.arange(5000) * 4).starts) == 1


def _expected(doc_id, text):
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_documents_are_rearranged_by_the_rule_and_restored(spark):
    rng = random.Random(2)
    words = ["a", "be", "é", "🦖x", "\x1c", " ", "<P", ">", "<", "S>", "M"]
    texts = ["", None, " ", "\n\t", "one", " one", "one ", "x <M> y", "<<S>>"] + [
        "".join(rng.choice(words) + rng.choice(["", " ", "  ", "\n", "\x0b"]) for _ in range(rng.choice([2, 5, 60, 3000]))) for _ in range(300)]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS form", "2 AS output").repartition(3)
    found = fill_in_middle(docs).withColumn("restored", restored(F.col("output"), F.col("form"))).collect()
    assert {row.doc_id: tuple(row)[1:6] for row in found} == {k: _expected(k, text) for k, text in rows}
    assert {row.doc_id: row.restored for row in found} == {k: text or "" for k, text in rows}
    assert {row.form for row in found} == {"plain", "psm", "spm"}


def test_no_rows_and_null_ids(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = fill_in_middle(spark.createDataFrame([(None, "a b"), (None, "a b")], "doc_id long, text string"), percent=100).collect()
    assert rows[0] == rows[1] and rows[0].form != "plain"
