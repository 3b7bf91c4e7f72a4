"""Publishing in rounds, partial refreshes, strict page parsing, deep rankings
and the stream that follows pages through the lake."""

from __future__ import annotations

import datetime as dt
import io
import json
import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from quotelake.functions import lenient_double
from quotelake.operators.gold import coin_performance, market_overview
from quotelake.operators.relational import top_k_per_group
from quotelake.plans import jobs, queries
from quotelake.plans.lake import Lake
from quotelake.schemas import API_FIELDS, BRONZE, SILVER
from quotelake.session import new_run_folder
from quotelake.sources.landing import STAGED_BATCH
from quotelake.sources.payloads import check_pages
from quotelake.streaming import lake as lake_stream


def new_lake(spark, name):
    return Lake(spark, new_run_folder(spark, name))


def files(root):
    return {os.path.join(d, f) for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


def test_listings_of_one_day_add_up(spark):
    at = dt.datetime(2024, 3, 1, 9)
    first = [(1, "coins_markets_20240301T090000Z.parquet", at, 10), (2, "coins_markets_20240301T100000Z.parquet", at, 20)]
    later = [(3, "coins_markets_20240301T110000Z.parquet", at, 30), (4, first[0][1], at + dt.timedelta(hours=5), 11)]
    schema = "file_id long, file_name string, landed_at timestamp, byte_size long"
    lake = new_lake(spark, "listings")
    assert jobs.publish_listing(spark.createDataFrame(later, schema), lake) == 2
    assert jobs.publish_listing(spark.createDataFrame(first, schema), lake) == 2
    assert jobs.publish_listing(spark.createDataFrame(first + later, schema), lake) == 0
    got = {r.file_name: (r.byte_size, r.uploads) for r in jobs.read_published(lake).collect()}
    assert got == {first[0][1]: (11, 2), first[1][1]: (20, 1), later[0][1]: (30, 1)}


# Made-up uploads (id, name, hour, rows in the file); the last of a name has 2, 0 and 4 rows.
UPLOADS = [
    (1, "coins_markets_20241305T090000Z.parquet", 0, 3),
    (2, "coins_markets_20241305T090000Z.parquet", 0, 2),
    (3, "coins_markets_20240601T090000Z.parquet", 0, 5),
    (4, "coins_markets_20240601T090000Z.parquet", 1, 0),
    (5, "coins_markets_20240601T100000Z.parquet", 2, 4),
    (6, "coins_markets_20240601T100000Z.parquet", 1, 6),
    (7, "other.parquet", 0, -1),
]


@pytest.mark.parametrize("rounds", [[UPLOADS], [UPLOADS[::2], UPLOADS[1::2]], [UPLOADS[1::2], UPLOADS[::2]], [UPLOADS, UPLOADS]])
def test_the_last_upload_of_a_file_counts_in_any_order(spark, rounds):
    def content(n):
        if n < 0:
            return b"not opened"
        row = {f.name: None for f in STAGED_BATCH.fields}
        buffer = io.BytesIO()
        table = pa.Table.from_pylist([row | {"coin_id": f"c{i}", "current_price": 1.0} for i in range(n)], to_arrow_schema(STAGED_BATCH))
        pq.write_table(table, buffer)
        return buffer.getvalue()

    lake = new_lake(spark, "uploads")
    for uploads in rounds:
        rows = [(i, name, dt.datetime(2024, 6, 1, hour), content(n)) for i, name, hour, n in uploads]
        jobs.publish_uploads(spark.createDataFrame(rows, "upload_id long, file_name string, uploaded_at timestamp, content binary"), lake)
    got = Counter((r.source_file, r.dt, r.landed_at.hour) for r in jobs.read_published_batches(lake).collect())
    assert got == {(UPLOADS[1][1], "2024-13-05", 0): 2, (UPLOADS[4][1], "2024-06-01", 2): 4}
    assert [r.upload_id for r in lake.batch_uploads.read().where("NOT accepted").collect()] == [7]


@pytest.mark.parametrize("body", ["{0} trailing", "{0}{0}", "{0}]", "{0},1", "1,\"#end\",null", "{0},\"#end\"]", "{0},\"#end\"] more", ""])
def test_text_after_the_array_is_not_json(spark, body):
    page = json.dumps([dict.fromkeys(sorted(API_FIELDS), 1)])
    got = check_pages(spark.createDataFrame([(page,), (body.replace("{0}", page),)], "body string")).collect()
    assert [r.reason for r in got] == ["ok", "not_json"]


def test_repeated_keys_and_odd_numbers(spark):
    page = json.dumps([dict.fromkeys(sorted(API_FIELDS), 1)]).replace('{"ath"', '{"ath": 2, "ath"', 1)
    assert check_pages(spark.createDataFrame([(page,)], "body string")).first().reason == "ok"
    values = ["12", "-1.5e3", " .5 ", "12d", "12f", "0x1p3", "Infinity", "1e999", "NaN", "", None]
    got = spark.createDataFrame([(v,) for v in values], "v string").select(lenient_double("v").alias("x")).collect()
    assert [r.x for r in got] == [12.0, -1500.0, 0.5] + [None] * 8


def test_overflowing_range_is_null(spark):
    row = dict.fromkeys(SILVER.names) | {"coin_id": "a", "current_price": 1e-3, "high_24h": 1e304, "low_24h": 0.0}
    assert coin_performance(spark.createDataFrame([tuple(row.values())], SILVER)).first().intraday_range_pct is None


def times(lake):
    """Data files of the lake with their change times."""
    return {f: os.path.getmtime(f) for f in files(lake.root.removeprefix("file:")) if "_loads" not in f}


def test_restating_days_changes_files_of_those_days_only(spark, sf0001):
    lake = queries.new_lake(spark, "partial")
    bronze = queries.bronze_of(spark, sf0001)
    lake.silver.replace(queries.silver_of(spark, sf0001))
    jobs.refresh_market_overview(lake)
    jobs.refresh_coin_performance(lake)
    before = times(lake)
    lo, hi = dt.date(2024, 3, 5), dt.date(2024, 3, 7)
    for _ in range(2):
        jobs.restate_silver(bronze, lake, lo, hi)
    after = times(lake)
    restated = [f"snapshot_date={lo + dt.timedelta(k)}" for k in range(3)]
    kept = {f: t for f, t in before.items() if not any(day in f for day in restated)}
    assert kept == {f: t for f, t in after.items() if not any(day in f for day in restated)} and not before.keys() & after.keys() - kept.keys()
    silver = lake.silver.read()
    written = lake.silver.read_load(lake.silver.log()[-1].load_id).select("snapshot_date").distinct().collect()
    assert {r[0] for r in written} <= {lo, lo + dt.timedelta(1), hi}
    assert silver.count() == silver.select("coin_id", "snapshot_date").distinct().count()
    for got, want in ((jobs.read_market_overview(lake), market_overview(silver)), (jobs.read_coin_performance(lake), coin_performance(silver))):
        assert got.count() == want.count() and got.select("snapshot_date", "current_price" if "coin_id" in got.columns else "num_coins").exceptAll(
            want.select("snapshot_date", "current_price" if "coin_id" in got.columns else "num_coins")
        ).isEmpty()


def test_days_are_replaced_emptied_and_read_once(spark):
    table = queries.new_lake(spark, "days").quality_report
    day = dt.date(2024, 1, 1)

    def rows(*days, n=1):
        return spark.createDataFrame([(d, n, 0, 0, 1.0, 2.0) for d in days], table.schema)

    def stored():
        return {r.snapshot_date: r.rows_loaded for r in table.read().collect()}

    assert not table.exists() and table.read().columns == list(table.columns)
    later = day + dt.timedelta(1)
    table.replace(rows(day, later, None))
    for n in range(2, 8):
        table.replace_days(rows(day, n=n))
    assert stored() == {day: 7, later: 1, None: 1}
    assert len(table.read().where(F.col("snapshot_date") == day).inputFiles()) == 3
    table.replace_days(rows(), F.col("snapshot_date") == later)
    assert stored() == {day: 7, None: 1}
    table.replace(rows(later, n=9))
    assert stored() == {later: 9}
    table.replace(rows())
    assert not table.exists()


def test_days_of_an_adopted_table_are_replaced_after_a_compaction(spark, sf0001):
    lake = queries.lake_with_silver(spark, sf0001, "adopted")
    day = F.col("snapshot_date") == dt.date(2024, 3, 5)
    with pytest.raises(ValueError, match="compact"):
        lake.silver.replace_days(lake.silver.read().limit(0), day)
    n = lake.silver.read().where(~day).count()
    lake.silver.compact()
    lake.silver.replace_days(lake.silver.read().limit(0), day)
    assert lake.silver.read().count() == n


def test_rows_under_impossible_days_are_refreshed_too(spark, sf0001):
    odd = queries.bronze_of(spark, sf0001).where("current_price > 0 and coin_id = 'bitcoin'").limit(1).withColumns(
        {"dt": F.lit("2024-13-05"), "coin_id": F.lit("only here")}
    )
    bronze = queries.bronze_of(spark, sf0001).unionByName(odd)
    lake = queries.lake_with_silver(spark, sf0001, "odd-days")
    jobs.incremental_refresh(bronze, lake, "2024-05-20", "2024-05-29")
    assert lake.silver.read().where("coin_id = 'only here'").count() == 1


def test_deep_ranking(spark):
    rows = spark.range(3000).select((F.col("id") % 2).alias("g"), "id")
    got = top_k_per_group(rows, ["g"], [F.col("id").desc()], 1200, skip=1100)
    assert {(r.g, r.position, r.id) for r in got.collect()} == {(g, p, 3000 - 2 * p + g) for g in (0, 1) for p in range(1101, 1201)}


def test_stream_resumes_between_bronze_and_silver(spark, sf0001, monkeypatch):
    pages = queries.payloads_of(spark, sf0001)
    results = []
    for stop in (False, True):
        lake = queries.lake_with_silver(spark, sf0001, "stream")
        jobs.refresh_market_overview(lake)
        pages.write.parquet(f"{lake.root}/landing")
        if stop:
            with monkeypatch.context() as broken:
                broken.setattr(lake_stream, "first_arrived_rows", lambda *_: 1 / 0)
                with pytest.raises(Exception):
                    lake_stream.start_lake_refresh(spark, f"{lake.root}/landing", lake, f"{lake.root}/progress").awaitTermination()
            assert lake.bronze.read().count() > 0
        lake_stream.start_lake_refresh(spark, f"{lake.root}/landing", lake, f"{lake.root}/progress").awaitTermination()
        rows = jobs.read_market_overview(lake).select("snapshot_date", "num_coins", "total_market_cap").collect()
        results.append((lake.bronze.read().count(), sorted(map(tuple, rows))))
    assert results[0] == results[1]


def test_a_page_without_a_clock_stops_the_streamed_silver_load(spark, sf0001):
    pages = queries.payloads_of(spark, sf0001).withColumn("run_clock", F.lit("no clock"))
    with pytest.raises(Exception, match="no readable snapshot_date"):
        lake_stream.refresh_from_pages(new_lake(spark, "no-clock"), pages)


def test_incremental_refresh_of_an_empty_bronze(spark, sf0001, monkeypatch):
    days = queries.silver_of(spark, sf0001).select("snapshot_date").distinct().count()
    monkeypatch.setattr(queries, "bronze_of", lambda spark, folder: spark.createDataFrame([], BRONZE))
    assert queries.incremental_daily_refresh(spark, sf0001).count() == days
