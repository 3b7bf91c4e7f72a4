"""Ready-to-run jobs over a folder of the lake's source tables.

Each function takes a Spark session and a folder holding
``bronze_markets.parquet``, ``silver_markets.parquet``,
``market_payloads.parquet`` and ``landing_files.parquet``, runs one job and
returns its result as a DataFrame. Jobs that write do so into a fresh lake
folder under the session's shared checkpoint folder and return what they
wrote, read back; Silver there starts as the given ``silver_markets``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators import gold, quality, silver, trends
from quotelake.plans import jobs, reports
from quotelake.plans.lake import Lake
from quotelake.schemas import BRONZE_COLUMNS, INGESTED_COLUMNS
from quotelake.session import new_run_folder, use_utc
from quotelake.sources.landing import route_file_names
from quotelake.sources.payloads import check_pages, field_profile
from quotelake.sources.tables import (
    read_bronze,
    read_landing_files,
    read_payloads,
    read_silver,
    table_path,
)


def _day(value: str | _dt.date) -> _dt.date:
    return value if isinstance(value, _dt.date) else _dt.date.fromisoformat(value)


def bronze_of(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_bronze(spark, table_path(folder, "bronze_markets"))


def silver_of(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_silver(spark, table_path(folder, "silver_markets"))


def payloads_of(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_payloads(spark, table_path(folder, "market_payloads"))


def landing_files_of(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_landing_files(spark, table_path(folder, "landing_files"))


def new_lake(spark: SparkSession, name: str) -> Lake:
    return Lake(spark, new_run_folder(spark, name))


def lake_with_silver(spark: SparkSession, folder: str, name: str) -> Lake:
    """A fresh lake whose Silver starts as the folder's ``silver_markets``,
    adopted in place."""
    use_utc(spark)
    lake = new_lake(spark, name)
    lake.silver.adopt(table_path(folder, "silver_markets"))
    return lake


# ------------------------------------------------------------------ Gold


def gold_market_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the daily market overview built from Silver."""
    lake = new_lake(spark, "gold_market_overview")
    jobs.refresh_market_overview(lake, silver=silver_of(spark, folder))
    return jobs.read_market_overview(lake)


def gold_coin_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the per coin and day performance table built from Silver."""
    lake = new_lake(spark, "gold_coin_performance")
    jobs.refresh_coin_performance(lake, silver=silver_of(spark, folder))
    return jobs.read_coin_performance(lake)


def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Silver load, quality report, overview and performance; the overview."""
    lake = lake_with_silver(spark, folder, "daily_refresh")
    jobs.daily_refresh(bronze_of(spark, folder), lake)
    return jobs.read_market_overview(lake)


def incremental_daily_refresh(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """A refresh of all Bronze up to the last ``days`` day partitions, then an
    incremental refresh of those days only, as a daily schedule runs it; the
    resulting overview."""
    lake = lake_with_silver(spark, folder, "incremental_daily_refresh")
    bronze = bronze_of(spark, folder)
    last = bronze.agg(F.max(F.try_to_date("dt", "yyyy-MM-dd")).alias("d")).first().d
    if last is None:
        jobs.daily_refresh(bronze, lake)
        return jobs.read_market_overview(lake)
    start = last - _dt.timedelta(days=days - 1)
    jobs.daily_refresh(bronze.where(F.col("dt") < F.lit(start.isoformat())), lake)
    jobs.incremental_refresh(bronze, lake, start, last)
    return jobs.read_market_overview(lake)


def end_to_end_from_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Landed pages into Bronze, then the daily refresh over all Bronze."""
    lake = lake_with_silver(spark, folder, "end_to_end_from_payloads")
    jobs.ingest_pages(payloads_of(spark, folder), lake)
    bronze = read_bronze(spark, table_path(folder, "bronze_markets")).unionByName(
        lake.bronze.read().select(*BRONZE_COLUMNS)
    )
    jobs.daily_refresh(bronze, lake)
    return jobs.read_market_overview(lake)


def reports_from_new_rows(spark: SparkSession, folder: str, last_days: int = 2) -> DataFrame:
    """Quality report and overview kept up to date from newly landed rows only.

    The landing days before the last few are caught up with at once; each later
    day is a call of its own, as a daily schedule makes it.
    """
    lake = lake_with_silver(spark, folder, "reports_from_new_rows")
    bronze = bronze_of(spark, folder)
    day = F.to_date("landed_at")
    found = sorted(r[0] for r in bronze.select(day).distinct().collect() if r[0])
    late = found[-last_days:]
    for since, until in [*((None, d) for d in late[:1]), *((d, d + _dt.timedelta(1)) for d in late)]:
        landed = F.col("landed_at") < F.lit(until).cast("timestamp")
        if since:
            landed = landed & (F.col("landed_at") >= F.lit(since).cast("timestamp"))
        reports.load_landed_days(bronze.where(landed), lake)
    return reports.both_reports(lake)


def overview_from_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Market overview straight from Bronze history, with no stored Silver."""
    return gold.market_overview(silver.rebuild_silver(bronze_of(spark, folder)))


def gold_partial_refresh(
    spark: SparkSession, folder: str, lo: str | _dt.date = "2024-03-10", hi: str | _dt.date = "2024-03-20"
) -> DataFrame:
    """After a late Silver load, recompute the overview for [lo, hi] only;
    stored days outside the range stay as they were."""
    lo_d, hi_d = _day(lo), _day(hi)
    lake = lake_with_silver(spark, folder, "gold_partial_refresh")
    jobs.refresh_market_overview(lake)
    jobs.load_silver(bronze_of(spark, folder), lake, all_history=True)
    jobs.refresh_market_overview(lake, lo_d, hi_d)
    return jobs.read_market_overview(lake).where(F.col("snapshot_date").between(F.lit(lo_d), F.lit(hi_d)))


def top_k_movers(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return gold.top_k_movers(silver_of(spark, folder), k)


def top_n_market_cap(spark: SparkSession, folder: str, n: int = 250, page: int = 1) -> DataFrame:
    return gold.top_n_market_cap(bronze_of(spark, folder), n, page)


def approx_price_change_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return gold.price_change_quantiles(silver_of(spark, folder))


def coin_daily_history(spark: SparkSession, folder: str) -> DataFrame:
    return gold.coin_daily_history(silver_of(spark, folder))


def rank_movers(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return gold.rank_movers(silver_of(spark, folder), k)


def symbol_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return gold.symbol_collisions(silver_of(spark, folder))


def coin_presence(spark: SparkSession, folder: str) -> DataFrame:
    return gold.coin_presence(silver_of(spark, folder))


def coin_volatility(spark: SparkSession, folder: str, snapshots: int = 7) -> DataFrame:
    """Rolling volatility of each coin's 24h change over its last snapshots."""
    return gold.coin_volatility(silver_of(spark, folder), snapshots)


def market_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Advancers, decliners and the cap-weighted 24h change per Silver day."""
    return gold.market_breadth(silver_of(spark, folder))


def dominance_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily bitcoin and ethereum dominance and its day-over-day change."""
    return gold.dominance_trend(gold.market_overview(silver_of(spark, folder)))


def gold_hourly_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the hourly candles built from every extraction run."""
    lake = new_lake(spark, "gold_hourly_candles")
    lake.hourly_candles.replace(trends.hourly_candles(bronze_of(spark, folder)))
    return lake.hourly_candles.read()


def market_index(spark: SparkSession, folder: str) -> DataFrame:
    """Chained index of the market, free of coins that come and go."""
    return trends.market_index(silver_of(spark, folder))


def coin_risk_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each coin's beta and correlation to bitcoin, and its deepest fall."""
    return trends.coin_risk_profile(silver_of(spark, folder))


def coin_identity_history(spark: SparkSession, folder: str) -> DataFrame:
    """Dated history of each coin's ticker and name."""
    return trends.coin_identity_history(silver_of(spark, folder))


# ---------------------------------------------------------------- Silver


def lake_withdraw_runs(
    spark: SparkSession, folder: str, since: str = "2024-03-18T10:15:00Z", until: str = "2024-03-23T10:15:00Z"
) -> DataFrame:
    """Withdraw faulty extraction runs from the whole lake; the overview afterwards."""
    lake = new_lake(spark, "lake_withdraw_runs")
    bronze = bronze_of(spark, folder).withColumns({c: F.lit(None).cast("long") for c in ("payload_id", "upload_id")})
    lake.bronze.replace(bronze)
    lake.silver.replace(silver_of(spark, folder))
    jobs.load_silver(lake.bronze.read(), lake, all_history=True)
    jobs.refresh_market_overview(lake)
    jobs.refresh_coin_performance(lake)
    jobs.withdraw_runs(lake, _dt.datetime.fromisoformat(since), _dt.datetime.fromisoformat(until))
    return jobs.read_market_overview(lake)


def silver_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Incremental Silver load from all of Bronze; the rows it appended."""
    lake = lake_with_silver(spark, folder, "silver_incremental_load")
    result = jobs.load_silver(bronze_of(spark, folder), lake, all_history=True)
    return lake.silver.read_load(result.load_id)


def silver_full_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rebuilt from all Bronze history, replacing the table."""
    lake = new_lake(spark, "silver_full_rebuild")
    jobs.rebuild_silver_table(bronze_of(spark, folder), lake)
    return lake.silver.read()


def silver_backfill_by_landing_day(spark: SparkSession, folder: str) -> DataFrame:
    """Silver after replaying one load per landing day, in landing order."""
    lake = lake_with_silver(spark, folder, "silver_backfill_by_landing_day")
    jobs.backfill_silver(bronze_of(spark, folder), lake)
    return lake.silver.read()


def silver_day_range_load(
    spark: SparkSession, folder: str, lo: str | _dt.date = "2024-03-15", hi: str | _dt.date = "2024-03-31"
) -> DataFrame:
    """Incremental load over the Bronze day partitions in [lo, hi] only."""
    lake = lake_with_silver(spark, folder, "silver_day_range_load")
    result = jobs.load_silver(quality.day_range(bronze_of(spark, folder), lo, hi), lake)
    return lake.silver.read_load(result.load_id)


def silver_rebuild_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Coin-days where incrementally loaded Silver holds another snapshot than
    a full rebuild would."""
    bronze, stored = bronze_of(spark, folder), silver_of(spark, folder)
    # Rows a load appends are those of the rebuild, so only stored ones can differ.
    return silver.rebuild_diff(stored, silver.rebuild_silver(bronze))


def silver_key_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every Bronze row with its verdict under the Silver rules."""
    return silver.key_history(bronze_of(spark, folder), silver_of(spark, folder))


def silver_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the daily quality report over raw Bronze."""
    lake = new_lake(spark, "silver_quality_report")
    jobs.refresh_quality_report(bronze_of(spark, folder), lake)
    return jobs.read_quality_report(lake)


def silver_load_blockers(spark: SparkSession, folder: str) -> DataFrame:
    return silver.load_blockers(bronze_of(spark, folder))


def bronze_typed(spark: SparkSession, folder: str) -> DataFrame:
    return silver.bronze_typed(bronze_of(spark, folder))


def bronze_rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine Bronze rows the validity rule discards, with the reason."""
    lake = new_lake(spark, "bronze_rejected_rows")
    jobs.quarantine_rows(silver.rejected_rows(bronze_of(spark, folder)), lake)
    return jobs.read_quarantined_rows(lake)


def acceptance_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Checks after a Silver load and overview refresh."""
    lake = lake_with_silver(spark, folder, "acceptance_checks")
    bronze = bronze_of(spark, folder)
    jobs.load_silver(bronze, lake, all_history=True)
    jobs.refresh_market_overview(lake)
    return jobs.acceptance_checks(bronze, lake)


def silver_restate_days(
    spark: SparkSession, folder: str, lo: str | _dt.date = "2024-03-05", hi: str | _dt.date = "2024-03-15"
) -> DataFrame:
    """Silver after restating the days in [lo, hi] from Bronze history."""
    lake = new_lake(spark, "silver_restate_days")
    lake.silver.replace(silver_of(spark, folder))
    jobs.refresh_market_overview(lake)
    jobs.refresh_coin_performance(lake)
    jobs.restate_silver(bronze_of(spark, folder), lake, _day(lo), _day(hi))
    return lake.silver.read()


def silver_compaction(spark: SparkSession, folder: str, appends: int = 3) -> DataFrame:
    """Silver stored by several appends, then rewritten as one generation."""
    lake = new_lake(spark, "silver_compaction")
    rows = silver_of(spark, folder)
    for i in range(appends):
        lake.silver.append(rows.where(F.pmod(F.xxhash64("coin_id"), F.lit(appends)) == i))
    jobs.compact_silver(lake)
    return lake.silver.read()


def gold_weekly_coin_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the weekly performance table built from Silver."""
    lake = new_lake(spark, "gold_weekly_coin_performance")
    jobs.refresh_weekly_performance(lake, silver_of(spark, folder))
    return lake.weekly_performance.read()


# ---------------------------------------------------------------- Bronze


def bronze_publish_files(spark: SparkSession, folder: str) -> DataFrame:
    """Publish uploaded batch files into Bronze; each file's last upload."""
    use_utc(spark)
    lake = new_lake(spark, "bronze_publish_files")
    jobs.publish_uploads(spark.read.parquet(table_path(folder, "staged_batches")), lake)
    return jobs.read_published_batches(lake)


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Landed pages normalised and appended to Bronze; the rows written."""
    lake = new_lake(spark, "bronze_ingest")
    jobs.ingest_pages(payloads_of(spark, folder), lake)
    return jobs.read_ingested(lake).select(*INGESTED_COLUMNS)


def payload_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict per landed page; rejected pages go to the quarantine."""
    lake = new_lake(spark, "payload_validation")
    return jobs.validate_pages(payloads_of(spark, folder), lake)


def payload_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    return field_profile(check_pages(payloads_of(spark, folder)))


def file_name_routing(spark: SparkSession, folder: str) -> DataFrame:
    return route_file_names(landing_files_of(spark, folder)).select("file_id", "file_name", "accepted", "dt")


def bronze_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish staged files by the day in their names; the published list."""
    lake = new_lake(spark, "bronze_publish")
    jobs.publish_listing(landing_files_of(spark, folder), lake)
    return jobs.read_published(lake)


def bronze_retry_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    return quality.retry_dedupe(bronze_of(spark, folder))


def bronze_batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.batch_summary(bronze_of(spark, folder))


def bronze_day_range_scan(
    spark: SparkSession, folder: str, lo: str | _dt.date = "2024-04-01", hi: str | _dt.date = "2024-04-07"
) -> DataFrame:
    return quality.day_range(bronze_of(spark, folder), lo, hi)


def quality_anomalies(spark: SparkSession, folder: str, drop_ratio: float = 0.2) -> DataFrame:
    return quality.quality_anomalies(quality.quality_report(bronze_of(spark, folder)), drop_ratio)


def quality_baseline_anomalies(spark: SparkSession, folder: str, days: int = 14, least: int = 7, limit: float = 4.0) -> DataFrame:
    """Days that depart from the usual level of the weeks before."""
    return quality.baseline_anomalies(quality.quality_report(bronze_of(spark, folder)), days, least, limit)


def duplicate_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_rows_report(bronze_of(spark, folder))


def late_arrivals(spark: SparkSession, folder: str, hours: float = 24.0) -> DataFrame:
    return quality.late_arrivals(bronze_of(spark, folder), hours)


def approx_distinct_coins_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return quality.approx_distinct_coins_per_day(bronze_of(spark, folder))


def missing_snapshot_days(spark: SparkSession, folder: str) -> DataFrame:
    return quality.missing_snapshot_days(bronze_of(spark, folder))
