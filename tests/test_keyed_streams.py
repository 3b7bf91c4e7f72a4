"""Streams with keyed state against plain versions, stopped and restarted."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quotelake.operators import silver
from quotelake.plans import queries
from quotelake.schemas import SILVER_COLUMNS
from quotelake.session import saved
from quotelake.streaming.keyed import start_keyed_silver, start_price_alerts
from tests.compare import assert_same_rows, rows_of_spark

DAYS = ["2024-03-20", "2024-04-20", "2024-12-31"]


def landed_by(bronze, day, since="2000-01-01"):
    return bronze.where((F.col("landed_at") >= since) & (F.col("landed_at") < day)).repartition(3)


def test_keyed_silver_equals_loading_each_batch(spark, sf0001):
    bronze = queries.bronze_of(spark, sf0001)
    lake = queries.lake_with_silver(spark, sf0001, "keyed-silver")
    since, stored = "2000-01-01", queries.silver_of(spark, sf0001)
    for day in DAYS:
        part = landed_by(bronze, day, since)
        part.write.mode("append").parquet(f"{lake.root}/landing")
        start_keyed_silver(spark, f"{lake.root}/landing", lake.silver, f"{lake.root}/progress").awaitTermination()
        stored, since = saved(stored.unionByName(silver.new_silver_rows(part, stored)), "stored"), day
    assert_same_rows(rows_of_spark(lake.silver.read()), rows_of_spark(stored.select(*SILVER_COLUMNS)))


def test_keyed_silver_writes_one_file_a_small_day(spark, sf0001):
    lake = queries.new_lake(spark, "keyed-files")
    landed_by(queries.bronze_of(spark, sf0001), DAYS[-1]).write.parquet(f"{lake.root}/landing")
    start_keyed_silver(spark, f"{lake.root}/landing", lake.silver, f"{lake.root}/progress").awaitTermination()
    files = lake.silver.read().select("snapshot_date", F.input_file_name()).distinct()
    assert {r["count"] for r in files.groupBy("snapshot_date").count().collect()} == {1}


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_price_alerts_match_plain_replay(spark, request, tables):
    bronze = queries.bronze_of(spark, request.getfixturevalue(tables))
    lake = queries.new_lake(spark, "alerts")
    since = "2000-01-01"
    for day in DAYS:
        landed_by(bronze, day, since).write.mode("append").parquet(f"{lake.root}/landing")
        since = day
        query = start_price_alerts(spark, f"{lake.root}/landing", lake.price_alerts, f"{lake.root}/progress", threshold_pct=5.0)
        query.awaitTermination()
    rows = silver.staged_rows(bronze, "landed_at").where("extracted_at IS NOT NULL").collect()
    want, state = [], {}
    for r in sorted(rows, key=lambda r: (r.landed_at, r.extracted_at, r.current_price)):
        taken, at, price = state.get(r.coin_id, (None, None, None))
        if taken is None:
            state[r.coin_id] = (r.extracted_at, r.extracted_at, r.current_price)
        elif r.extracted_at > taken:
            change = (r.current_price / price - 1) * 100
            if abs(change) >= 5:
                want.append((r.coin_id, r.extracted_at, r.current_price, at, price, change))
                at, price = r.extracted_at, r.current_price
            state[r.coin_id] = (r.extracted_at, at, price)
    assert want
    assert_same_rows(rows_of_spark(lake.price_alerts.read()), want)


def test_a_batch_enters_a_table_once(spark):
    table = queries.new_lake(spark, "once").price_alerts
    rows = spark.createDataFrame([("a", None, 1.0, None, 1.0, 0.0)], table.schema)
    table.write_files(rows, "alerts-1/stopped before its log record")
    assert [table.append_once(rows, name).rows for name in ("alerts-1", "alerts-1", "alerts-2")] == [1, 0, 1]
    assert table.read().count() == 2
