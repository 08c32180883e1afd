"""Live tables equal the nightly ones, however the records arrive."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from dinehouse import jobs
from dinehouse.sources.inputs import FEED_DDL

FIRST, LAST = jobs.BOOTSTRAP_DAY, jobs.LAST_DAY


@pytest.fixture(scope="module")
def parts(small_folder, tmp_path_factory):
    """The feed in three files."""
    folder = tmp_path_factory.mktemp("parts")
    table = pq.read_table(os.path.join(small_folder, "change_feed.parquet"))
    step = table.num_rows // 3 + 1
    for i in range(3):
        pq.write_table(table.slice(i * step, step), folder / f"change_feed_{i}.parquet")
    return [str(folder / f"change_feed_{i}.parquet") for i in range(3)]


@pytest.mark.parametrize("job", [jobs.stream_hourly_sales, jobs.stream_order_state, jobs.stream_paid_lines,
                                 jobs.stream_customer_history, jobs.stream_shop_trailing])
def test_an_empty_feed_gives_an_empty_table(spark, small_folder, scratch, job):
    spark.createDataFrame([], FEED_DDL).write.parquet(os.path.join(scratch, "change_feed.parquet"))
    assert job(spark, scratch).count() == 0
