"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io

import pytest

from quotelake.operators import gold, quality, silver
from quotelake.plans import queries


def plan_text(df, mode="formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()


def test_validity_filter_reaches_the_scan(spark, sf001):
    text = plan_text(silver.staged_rows(queries.bronze_of(spark, sf001)))
    assert "IsNotNull(coin_id)" in text and "GreaterThan(current_price,0.0)" in text


def test_latest_per_key_limits_rows_before_the_shuffle(spark, sf001):
    text = plan_text(silver.rebuild_silver(queries.bronze_of(spark, sf001)))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_overview_is_one_shuffle_with_map_side_partials(spark, sf001):
    text = plan_text(gold.market_overview(queries.silver_of(spark, sf001)), mode="simple")
    assert text.count("Exchange") == 1
    assert "partial_" in text or "SortAggregate" in text


def test_coin_performance_has_no_shuffle(spark, sf001):
    text = plan_text(gold.coin_performance(queries.silver_of(spark, sf001)), mode="simple")
    assert "Exchange" not in text


def test_day_range_is_pushed_to_the_scan(spark, sf001):
    text = plan_text(quality.day_range(queries.bronze_of(spark, sf001), "2024-04-01", "2024-04-07"))
    assert "GreaterThanOrEqual(dt,2024-04-01)" in text and "LessThanOrEqual(dt,2024-04-07)" in text


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(quality.late_arrivals(queries.bronze_of(spark, sf001)))
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert read and all("coin_id" not in line and "dt" in line for line in read)


PURE_JOBS = [
    "overview_from_bronze",
    "top_k_movers",
    "top_n_market_cap",
    "payload_field_profile",
    "file_name_routing",
    "bronze_retry_dedupe",
    "bronze_batch_summary",
    "bronze_day_range_scan",
    "quality_anomalies",
    "duplicate_rows_report",
    "late_arrivals",
    "approx_distinct_coins_per_day",
    "approx_price_change_quantiles",
    "coin_daily_history",
    "rank_movers",
    "symbol_collisions",
    "coin_presence",
    "missing_snapshot_days",
    "bronze_typed",
    "silver_rebuild_diff",
    "silver_load_blockers",
]


@pytest.mark.parametrize("name", PURE_JOBS)
def test_no_python_in_the_plan(spark, sf0001, name):
    text = plan_text(getattr(queries, name)(spark, sf0001), mode="simple")
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"):
        assert node not in text


def test_silver_reads_only_rows_of_logged_loads(spark, sf001):
    from quotelake.plans.lake import Lake
    from quotelake.session import new_load_id, new_run_folder

    lake = Lake(spark, new_run_folder(spark, "test-plan-silver"))
    loaded = lake.silver.replace(queries.silver_of(spark, sf001))
    lake.silver.write_files(queries.silver_of(spark, sf001), new_load_id())
    text = plan_text(lake.silver.read())
    assert f"generation={loaded.load_id}" in text and f"EqualTo(load_id,{loaded.load_id})" in text


def test_day_range_load_prunes_stored_silver_days(spark, sf001):
    from quotelake.operators.quality import day_range
    from quotelake.plans.lake import Lake
    from quotelake.session import new_run_folder

    lake = Lake(spark, new_run_folder(spark, "test-plan-dpp"))
    lake.silver.replace(queries.silver_of(spark, sf001))
    bronze = day_range(queries.bronze_of(spark, sf001), "2024-03-15", "2024-03-31")
    text = plan_text(silver.new_silver_rows(bronze, lake.silver.read()))
    assert "dynamicpruningexpression(snapshot_date" in text


def test_full_load_scans_bronze_once(spark, sf001):
    bronze, stored = queries.bronze_of(spark, sf001), queries.silver_of(spark, sf001)
    text = plan_text(silver.new_silver_rows(bronze, stored, all_history=True), mode="simple")
    assert text.count("bronze_markets.parquet") == 1


def test_page_skip_reads_only_the_incoming_bronze_days(spark, sf001):
    from quotelake.plans import jobs
    from quotelake.plans.lake import Lake
    from quotelake.session import new_run_folder
    from quotelake.sources.payloads import check_pages

    lake = Lake(spark, new_run_folder(spark, "test-plan-skip"))
    jobs.ingest_pages(queries.payloads_of(spark, sf001), lake)
    text = plan_text(jobs._not_yet_stored(check_pages(queries.payloads_of(spark, sf001)), lake))
    assert "PartitionFilters: [" in text and "dt#" in text.split("PartitionFilters: [", 1)[1].split("]", 1)[0]


def test_top_n_limits_rows_before_the_shuffle(spark, sf001):
    text = plan_text(gold.top_n_market_cap(queries.bronze_of(spark, sf001)), mode="simple")
    assert "WindowGroupLimit" in text and text.count("Exchange") == 1
