"""Physical-plan properties: no Python in the cleaning and publishing plans, no shuffle in
listing cleaning, pushed-down pruning in the city partition read."""

import re

from conftest import data_dir
from hostlens.plans import listings as L
from hostlens.plans import publish as P
from hostlens.plans import reviews as R
from hostlens.sources.tables import table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_and_publishing_run_in_the_jvm(spark):
    d = data_dir()
    for df in (P.final_listings_frame(spark, d), P.market_summary_job(spark, d), R.polarity_frame(spark, d)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_listing_cleaning_does_not_shuffle_listings(spark):
    d = data_dir()
    plan = _plan(L.clean_listings(table(spark, d, "raw_listings"), table(spark, d, "cities")))
    shuffled = re.findall(r"Exchange hashpartitioning\((\w+)", plan)
    assert "SortMergeJoin" not in plan and set(shuffled) <= {"__lookup_key", "region"}


def test_scan_prunes_columns(spark):
    d = data_dir()
    plan = _plan(table(spark, d, "raw_reviews").select("listing_id", "id").where("id > 5"))
    assert "ReadSchema: struct<listing_id:bigint,id:bigint>" in plan and "GreaterThan(id,5)" in plan
