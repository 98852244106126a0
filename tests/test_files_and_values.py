"""CSV lines and files, strict values, and results that don't depend on partitioning.

All rows and files here are made up for the tests; answers are worked out by hand.
"""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from uriage.functions import values
from uriage.operators import analytics, identity, sketches
from uriage.plans import landing_jobs
from uriage.sources import  partitioned, scratch


def landing_table(spark, files):
    rows = [("d1", name, n, line) for name, lines in files.items() for n, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "drop_id string, file_name string, line_no int, line string")


def write_inputs(folder, quantity="2"):
    folder.mkdir()
    (folder / "customers.csv").write_text("﻿customer_id,name,email,age,prefecture,registered_at\nC1,Aki,a@x.jp,30,Tokyo,2024-01-01\nC2,Bo,,,Osaka,\n")
    (folder / "products.csv").write_text('product_id,product_name,category,unit_price\nP1,"Pen, red",Office,101\nP2,Cup,Home,300\n')
    (folder / "sales.csv").write_text(
        "sale_id,customer_id,product_id,quantity,discount_rate,sale_date\n"
        f"S1,C1,P1,{quantity},0.5,2024-03-01\nS2,C2,P2,1,0,2024/03/02\nS3,C9,P2,1,0,2024-03-02\n"
    )
    return str(folder)


def test_a_trailing_line_break_is_no_part_of_a_date_or_number(spark):
    texts = spark.createDataFrame([("2024-01-01\n",), ("2024-01-01",)], "t string")
    assert [r[0] is None for r in texts.select(values.parse_datetime("t")).collect()] == [True, False]
    assert spark.range(1).select(values.is_decimal_text(F.lit("1.5\n"))).first()[0] is False


def test_sample_does_not_depend_on_partitioning(spark):
    rows = spark.range(20_000).withColumn("a.b", F.col("id") % 7)
    drawn = [sorted(r["id"] for r in sketches.stratified_sample(rows.repartition(n), 0.05, 3).collect()) for n in (1, 9)]
    assert drawn[0] == drawn[1] and 850 < len(drawn[0]) < 1150


def test_month_and_category_grid_takes_any_name(spark):
    day = dt.datetime(2024, 1, 5)
    rows = [("A.B", 5, day), ("Food", 1, day), ("food", 2, dt.datetime(2024, 2, 1)), (None, 9, day)]
    enriched = spark.createDataFrame(rows, "category string, total_amount long, sale_date timestamp_ntz")
    got = {(r["sale_month"], r["category"]): r["total_amount"] for r in analytics.monthly_category_long(enriched).collect()}
    assert got == {(m, c): {("2024-01", "A.B"): 5, ("2024-01", "Food"): 1, ("2024-02", "food"): 2}.get((m, c), 0)
                   for m in ("2024-01", "2024-02") for c in ("A.B", "Food", "food")}


def test_a_long_chain_of_records_is_one_cluster(spark):
    rows = [(f"C{i + k:05}", f"mail{i}@x.jp") for i in range(1000) for k in (0, 1)]
    found = identity.identity_clusters(spark.createDataFrame(rows, "customer_id string, email string"))
    assert [(r["cluster_id"], r["n"]) for r in found.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n")).collect()] == [("C00000", 1001)]


def test_a_large_month_can_be_split(spark, tmp_path):
    day = F.lit("2024-01-05").cast("timestamp_ntz")
    df = spark.range(200_000).select(F.col("id"), F.xxhash64("id").alias("x"), day.alias("sale_date"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "256k")
    try:
        for _ in range(2):
            partitioned.write_monthly(df, str(tmp_path / "t"))
    finally:
        spark.conf.set(size, before)
    assert len([f for f in os.listdir(tmp_path / "t" / "sale_month=2024-01") if f.endswith(".parquet")]) > 1
    assert spark.read.parquet(str(tmp_path / "t")).count() == 200_000


def test_what_a_stored_table_shuffled_leaves_the_disk_at_once(spark, tmp_path):
    on_disk = lambda: spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().size()
    before = on_disk()
    kept = scratch.stored(spark.range(10_000).repartition(4, "id"), str(tmp_path / "numbers"))
    deadline = time.monotonic() + 10
    while on_disk() > before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert on_disk() <= before
    assert kept.count() == 10_000


def test_many_small_drops_are_written_by_several_tasks(spark, tmp_path):
    made_up = "'s' AS sale_id, 'c' AS customer_id, 'Aki' AS name, 'Pen' AS category, 1L AS quantity, timestamp_ntz'2024-05-01' AS sale_date, 5L AS total_amount"
    rows = spark.range(64).selectExpr("concat('d', id) AS drop_id", *made_up.split(", "))
    landing_jobs.write_drop_outputs(rows, str(tmp_path))
    for output in ("sales_enriched", "customer_summary", "category_summary", "daily_sales"):
        parts = [p.name.split("-")[1] for p in tmp_path.glob(f"drop_id=*/output={output}.csv/part-*.csv")]
        assert len(parts) == 64 and len(set(parts)) > 1
