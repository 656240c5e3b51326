"""The monthly refresh: tables and log after all months, after a stop, and after a repeated run."""

import pytest

from compare import assert_same
from conftest import data_dir
from hostlens.plans.listings_sql import LISTING_SNAPSHOT_UPSERT_SQL
from hostlens.plans.publish import listing_snapshot_upsert_job
from hostlens.plans.publish_sql import FINAL_LISTINGS_BY_LISTING_SQL
from hostlens.plans.refresh import monthly_refresh_job
from hostlens.plans.refresh_sql import MONTHLY_REFRESH_SQL
from hostlens.plans.reviews_sql import CLEAN_REVIEWS_SQL


def test_the_job_returns_the_log_and_leaves_a_finished_store_alone(spark, duck, tmp_path):
    for _ in range(2):
        assert_same(monthly_refresh_job(spark, data_dir(), str(tmp_path / "store")), duck, MONTHLY_REFRESH_SQL)
    assert len(list((tmp_path / "store").iterdir())) == 2
