"""Results in a running session follow the input files."""

import os
import shutil

from dinehouse import jobs


def test_a_replaced_snapshot_is_seen(spark, small_folder, scratch):
    for name in os.listdir(small_folder):
        if name.endswith("_snap.parquet") or name == "change_feed.parquet":
            source = os.path.join(small_folder, name)
            copy = shutil.copytree if os.path.isdir(source) else shutil.copyfile
            copy(source, os.path.join(scratch, name))
    folder = f"file://{scratch}"
    jobs.shop_order_nd(spark, folder).collect()
    log = jobs.landed_inputs(spark, folder).log
    assert jobs.landed_inputs(spark, folder) is jobs.landed_inputs(spark, folder)

    shops = spark.read.parquet(os.path.join(small_folder, "shop_snap.parquet"))
    shops = shops.withColumn("type", shops.id.substr(1, 0)).toPandas()
    os.remove(os.path.join(scratch, "shop_snap.parquet"))
    shops.to_parquet(os.path.join(scratch, "shop_snap.parquet"), index=False)
    for job in (jobs.shop_order_nd, jobs.shop_trade_stats):
        kinds = {r.shop_type for r in job(spark, folder).where("shop_name IS NOT NULL").collect()}
        assert kinds == {""}
    assert jobs.landed_inputs(spark, folder).log is log
