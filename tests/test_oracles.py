"""Each job against its reference SQL, on the sf0.01 tables and on the odd
tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from quotelake.operators import gold, quality, silver, trends
from quotelake.plans import jobs, queries
from quotelake.sources import landing, payloads
from tests.compare import assert_matches_sql

CASES = [
    ("gold_hourly_candles", queries.gold_hourly_candles, trends.HOURLY_CANDLES_SQL),
    ("market_index", queries.market_index, trends.MARKET_INDEX_SQL),
    ("coin_risk_profile", queries.coin_risk_profile, trends.COIN_RISK_PROFILE_SQL),
    ("coin_identity_history", queries.coin_identity_history, trends.COIN_IDENTITY_HISTORY_SQL),
    ("quality_baseline_anomalies", queries.quality_baseline_anomalies, quality.BASELINE_ANOMALIES_SQL),
    ("lake_withdraw_runs", queries.lake_withdraw_runs, jobs.WITHDRAWN_RUNS_SQL),
    ("gold_market_overview", queries.gold_market_overview, gold.MARKET_OVERVIEW_SQL),
    ("gold_coin_performance", queries.gold_coin_performance, gold.COIN_PERFORMANCE_SQL),
    ("top_k_movers", queries.top_k_movers, gold.TOP_K_MOVERS_SQL),
    ("top_n_market_cap", queries.top_n_market_cap, gold.TOP_N_MARKET_CAP_SQL),
    ("coin_daily_history", queries.coin_daily_history, gold.COIN_DAILY_HISTORY_SQL),
    ("rank_movers", queries.rank_movers, gold.RANK_MOVERS_SQL),
    ("symbol_collisions", queries.symbol_collisions, gold.SYMBOL_COLLISIONS_SQL),
    ("coin_presence", queries.coin_presence, gold.COIN_PRESENCE_SQL),
    ("market_breadth", queries.market_breadth, gold.MARKET_BREADTH_SQL),
    ("coin_volatility", queries.coin_volatility, gold.COIN_VOLATILITY_SQL),
    ("dominance_trend", queries.dominance_trend, gold.DOMINANCE_TREND_SQL),
    ("silver_quality_report", queries.silver_quality_report, quality.QUALITY_REPORT_SQL),
    ("quality_anomalies", queries.quality_anomalies, quality.QUALITY_ANOMALIES_SQL),
    ("bronze_retry_dedupe", queries.bronze_retry_dedupe, quality.BRONZE_RETRY_DEDUPE_SQL),
    ("duplicate_rows_report", queries.duplicate_rows_report, quality.DUPLICATE_ROWS_REPORT_SQL),
    ("late_arrivals", queries.late_arrivals, quality.LATE_ARRIVALS_SQL),
    ("bronze_batch_summary", queries.bronze_batch_summary, quality.BRONZE_BATCH_SUMMARY_SQL),
    ("bronze_day_range_scan", queries.bronze_day_range_scan, quality.BRONZE_DAY_RANGE_SCAN_SQL),
    ("missing_snapshot_days", queries.missing_snapshot_days, quality.MISSING_SNAPSHOT_DAYS_SQL),
    ("file_name_routing", queries.file_name_routing, landing.FILE_NAME_ROUTING_SQL),
    ("bronze_publish", queries.bronze_publish, landing.BRONZE_PUBLISH_SQL),
    ("payload_validation", queries.payload_validation, payloads.PAYLOAD_VALIDATION_SQL),
    ("bronze_typed", queries.bronze_typed, silver.BRONZE_TYPED_SQL),
    ("silver_full_rebuild", queries.silver_full_rebuild, silver.SILVER_FULL_REBUILD_SQL),
    ("silver_incremental_load", queries.silver_incremental_load, silver.SILVER_INCREMENTAL_LOAD_SQL),
    ("silver_load_blockers", queries.silver_load_blockers, silver.SILVER_LOAD_BLOCKERS_SQL),
    ("silver_key_history", queries.silver_key_history, silver.SILVER_KEY_HISTORY_SQL),
    ("bronze_rejected_rows", queries.bronze_rejected_rows, silver.BRONZE_REJECTED_ROWS_SQL),
    ("daily_refresh", queries.daily_refresh, jobs.DAILY_REFRESH_SQL),
    ("incremental_daily_refresh", queries.incremental_daily_refresh, jobs.DAILY_REFRESH_SQL),
    ("gold_partial_refresh", queries.gold_partial_refresh, jobs.GOLD_PARTIAL_REFRESH_SQL),
    ("silver_rebuild_diff", queries.silver_rebuild_diff, jobs.SILVER_REBUILD_DIFF_SQL),
    ("overview_from_bronze", queries.overview_from_bronze, jobs.OVERVIEW_FROM_BRONZE_SQL),
    ("silver_day_range_load", queries.silver_day_range_load, jobs.SILVER_DAY_RANGE_LOAD_SQL),
    ("acceptance_checks", queries.acceptance_checks, jobs.ACCEPTANCE_CHECKS_SQL),
    ("silver_backfill_by_landing_day", queries.silver_backfill_by_landing_day, jobs.SILVER_BACKFILL_BY_LANDING_DAY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, tables, name, job, sql):
    folder = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, folder), folder, sql)
