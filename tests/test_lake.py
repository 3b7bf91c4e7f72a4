"""Write paths: logged tables, reruns, interrupted writes, partial refresh,
publication and routing."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from quotelake.plans import jobs
from quotelake.plans.lake import Lake
from quotelake.plans.queries import bronze_of, silver_of
from quotelake.schemas import LANDING_FILES
from quotelake.session import new_load_id, new_run_folder
from quotelake.sources.landing import route_file_names


def same_row(a, b) -> bool:
    return all(
        math.isclose(x, y, rel_tol=1e-9) if isinstance(x, float) and isinstance(y, float) else x == y
        for x, y in zip(a, b)
    )


def fresh_lake(spark, name):
    return Lake(spark, new_run_folder(spark, name))


def test_rerun_appends_nothing_and_stored_rows_never_change(spark, sf001):
    lake = fresh_lake(spark, "test-rerun")
    lake.silver.replace(silver_of(spark, sf001))
    before = {tuple(r) for r in lake.silver.read().collect()}
    first = jobs.load_silver(bronze_of(spark, sf001), lake)
    second = jobs.load_silver(bronze_of(spark, sf001), lake)
    after = {tuple(r) for r in lake.silver.read().collect()}
    assert first.rows > 0 and second.rows == 0
    assert before <= after and len(after) == len(before) + first.rows
    keys = lake.silver.read().groupBy("coin_id", "snapshot_date").count()
    assert keys.where("count > 1").count() == 0


def test_files_of_an_unlogged_write_are_never_read(spark, sf001):
    lake = fresh_lake(spark, "test-unlogged")
    lake.silver.replace(silver_of(spark, sf001))
    n = lake.silver.read().count()
    lake.silver.write_files(silver_of(spark, sf001), new_load_id())
    assert lake.silver.read().count() == n
    result = jobs.load_silver(bronze_of(spark, sf001), lake)
    assert lake.silver.read().count() == n + result.rows


def test_replace_switches_readers_in_one_step(spark, sf001):
    lake = fresh_lake(spark, "test-replace")
    lake.silver.replace(silver_of(spark, sf001))
    jobs.rebuild_silver_table(bronze_of(spark, sf001), lake)
    rebuilt = lake.silver.read()
    assert rebuilt.count() == rebuilt.select("coin_id", "snapshot_date").distinct().count()
    assert [r.kind for r in lake.silver.live_loads()] == ["replace"]


def test_partial_overview_refresh_keeps_other_days(spark, sf001):
    lake = fresh_lake(spark, "test-partial")
    lake.silver.replace(silver_of(spark, sf001))
    jobs.refresh_market_overview(lake)
    stored = {r.snapshot_date: r for r in jobs.read_market_overview(lake).collect()}
    jobs.load_silver(bronze_of(spark, sf001), lake)
    lo, hi = dt.date(2024, 3, 10), dt.date(2024, 3, 20)
    jobs.refresh_market_overview(lake, lo, hi)
    after = {r.snapshot_date: r for r in jobs.read_market_overview(lake).collect()}
    outside = [d for d in after if not lo <= d <= hi]
    assert outside and all(after[d] == stored[d] for d in outside)
    full = {r.snapshot_date: r for r in jobs.market_overview(lake.silver.read()).collect()}
    assert all(same_row(after[d], full[d]) for d in after if lo <= d <= hi)
    assert set(outside) == {d for d in stored if not lo <= d <= hi}


def test_daily_refresh_runs_in_order_and_gold_reads_loaded_silver(spark, sf001):
    lake = fresh_lake(spark, "test-refresh")
    lake.silver.replace(silver_of(spark, sf001))
    result = jobs.daily_refresh(bronze_of(spark, sf001), lake)
    silver_days = lake.silver.read().select("snapshot_date").distinct().count()
    assert result.overview_rows == silver_days
    assert result.performance_rows == lake.silver.read().count()
    assert jobs.read_quality_report(lake).count() == result.quality_rows


def test_publish_keeps_latest_upload_once(spark):
    t0 = dt.datetime(2026, 1, 1, 10)
    # A made-up listing of staged files.
    listing = spark.createDataFrame(
        [
            (1, "coins_markets_20250101T120000Z.parquet", t0, 100),
            (2, "coins_markets_20250101T120000Z.parquet", t0 + dt.timedelta(hours=1), 120),
            (3, "coins_markets_20250101.parquet", t0, 50),
            (4, " coins_markets_20250102T120000Z.parquet", t0, 60),
            (5, "coins_markets_20251399T120000Z.parquet.bak", t0, 70),
        ],
        LANDING_FILES,
    )
    routed = {r.file_id: (r.accepted, r.dt) for r in route_file_names(listing).collect()}
    assert routed == {
        1: (True, "2025-01-01"),
        2: (True, "2025-01-01"),
        3: (False, None),
        4: (False, None),
        5: (True, "2025-13-99"),
    }
    lake = fresh_lake(spark, "test-publish")
    jobs.publish_listing(listing, lake)
    jobs.publish_listing(listing, lake)
    got = {r.file_name: (r.dt, r.byte_size, r.uploads) for r in jobs.read_published(lake).collect()}
    assert got == {
        "coins_markets_20250101T120000Z.parquet": ("2025-01-01", 120, 2),
        "coins_markets_20251399T120000Z.parquet.bak": ("2025-13-99", 70, 1),
    }


def test_backfill_replays_one_load_per_landing_day(spark, sf001):
    lake = fresh_lake(spark, "test-backfill")
    lake.silver.replace(silver_of(spark, sf001))
    bronze = bronze_of(spark, sf001)
    results = jobs.backfill_silver(bronze, lake)
    days = bronze.select(F.to_date("landed_at")).distinct().count()
    assert len(results) == days
    silver = lake.silver.read()
    assert silver.count() == silver.select("coin_id", "snapshot_date").distinct().count()
    stored = silver_of(spark, sf001)
    assert stored.subtract(silver).count() == 0


def test_compaction_keeps_content_in_one_generation(spark, sf001):
    lake = fresh_lake(spark, "test-compact")
    lake.silver.adopt(f"{sf001}/silver_markets.parquet")
    jobs.load_silver(bronze_of(spark, sf001), lake)
    before = {tuple(r) for r in lake.silver.read().collect()}
    lake.silver.compact()
    assert [r.kind for r in lake.silver.live_loads()] == ["replace"]
    assert {tuple(r) for r in lake.silver.read().collect()} == before


def test_publishing_staged_files_routes_by_name_and_keeps_latest_upload(spark, sf001, tmp_path):
    from quotelake.operators.quality import retry_dedupe
    from quotelake.schemas import BRONZE_COLUMNS
    from quotelake.sources.landing import STAGED_BATCH

    import os
    import time

    import pyarrow.parquet as pq

    sample = bronze_of(spark, sf001).where("snapshot_date = '2024-03-05'").select(*STAGED_BATCH.names)
    rows = sample.count()
    # Made-up staged uploads: a good name, a name without a time part, and a
    # good name with a suffix (accepted: the check is anchored at the start).
    names = [
        "coins_markets_20240305T101000Z.parquet",
        "coins_markets_20240305.parquet",
        "coins_markets_20240306T090000Z.parquet.bak",
    ]

    table = sample.toArrow()

    def stage(folder, chosen):
        os.makedirs(folder)
        for name in chosen:
            pq.write_table(table, os.path.join(folder, name))

    lake = fresh_lake(spark, "test-publish-files")
    stage(tmp_path / "first", names)
    jobs.publish_staged_files(spark, str(tmp_path / "first"), lake)
    time.sleep(1.1)
    stage(tmp_path / "second", names[:1])
    jobs.publish_staged_files(spark, str(tmp_path / "second"), lake)

    bronze = lake.bronze.read().select(*BRONZE_COLUMNS)
    by_file = {(r.source_file, r.dt): r["count"] for r in bronze.groupBy("source_file", "dt").count().collect()}
    assert by_file == {
        (names[0], "2024-03-05"): 2 * rows,
        (names[2], "2024-03-06"): rows,
    }
    latest = retry_dedupe(bronze)
    assert latest.where(f"source_file = '{names[0]}'").count() == rows
    assert latest.columns == list(BRONZE_COLUMNS)


def test_ingesting_the_same_pages_twice_adds_nothing(spark, sf001):
    from quotelake.plans.queries import payloads_of

    lake = fresh_lake(spark, "test-ingest-twice")
    first = jobs.ingest_pages(payloads_of(spark, sf001), lake)
    second = jobs.ingest_pages(payloads_of(spark, sf001), lake)
    assert first.rows_written > 0 and second.rows_written == 0
    assert jobs.read_ingested(lake).count() == first.rows_written
    pages = jobs.read_rejected_pages(lake)
    assert pages.count() == pages.select("payload_id").distinct().count()
    per_batch = jobs.rows_written_per_batch(lake).agg({"rows_written": "sum"}).first()[0]
    assert per_batch == first.rows_written


def test_acceptance_checks_count_offending_rows(spark, sf001):
    lake = fresh_lake(spark, "test-acceptance")
    lake.silver.adopt(f"{sf001}/silver_markets.parquet")
    bronze = bronze_of(spark, sf001)
    jobs.load_silver(bronze, lake)
    overview = jobs.market_overview(lake.silver.read())
    # A made-up extra overview row twice for a day Silver does not hold, and a
    # second row for a day it does.
    first_day = overview.agg(F.min("snapshot_date")).first()[0]
    stray = overview.where(F.col("snapshot_date") == F.lit(first_day))
    absent = stray.withColumn("snapshot_date", F.lit(dt.date(1999, 1, 1)))
    lake.market_overview.replace(overview.unionByName(stray).unionByName(absent).unionByName(absent))
    checks = {r.check: (r.passed, r.failing) for r in jobs.acceptance_checks(bronze, lake).collect()}
    assert checks["overview_one_row_per_day"] == (False, 3)
    assert checks["silver_key_unique"] == (True, 0)
    assert checks["silver_key_not_null"] == (True, 0)
    assert checks["silver_price_positive"] == (True, 0)
    assert checks["rerun_adds_nothing"] == (True, 0)


def test_incremental_refresh_after_a_full_refresh_equals_one_full_refresh(spark, sf001):
    bronze = bronze_of(spark, sf001)
    full = fresh_lake(spark, "test-full-refresh")
    full.silver.adopt(f"{sf001}/silver_markets.parquet")
    jobs.daily_refresh(bronze, full)
    part = fresh_lake(spark, "test-incremental-refresh")
    part.silver.adopt(f"{sf001}/silver_markets.parquet")
    jobs.daily_refresh(bronze.where("dt < '2024-04-01'"), part)
    jobs.incremental_refresh(bronze, part, "2024-04-01", "2024-12-31")

    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)

    def same(a, b):
        return len(a) == len(b) and all(same_row(x, y) for x, y in zip(a, b))

    assert rows(full.silver.read()) == rows(part.silver.read())
    assert same(rows(jobs.read_quality_report(full)), rows(jobs.read_quality_report(part)))
    assert same(rows(jobs.read_market_overview(full)), rows(jobs.read_market_overview(part)))
    assert same(rows(jobs.read_coin_performance(full)), rows(jobs.read_coin_performance(part)))


def test_refresh_with_empty_bronze_keeps_silver_and_builds_gold(spark, sf001):
    from quotelake.operators.quality import missing_snapshot_days
    from quotelake.schemas import BRONZE

    empty = spark.createDataFrame([], BRONZE)
    lake = fresh_lake(spark, "test-empty")
    lake.silver.adopt(f"{sf001}/silver_markets.parquet")
    result = jobs.daily_refresh(empty, lake)
    assert result.silver_load.rows == 0 and result.quality_rows == 0
    days = silver_of(spark, sf001).select("snapshot_date").distinct().count()
    assert jobs.read_market_overview(lake).count() == days
    assert jobs.backfill_silver(empty, lake) == []
    assert missing_snapshot_days(empty).count() == 0
    jobs.incremental_refresh(empty, lake, "2024-01-01", "2024-12-31")
    assert jobs.read_market_overview(lake).count() == days
