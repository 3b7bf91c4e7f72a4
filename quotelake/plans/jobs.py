"""The lake's jobs: Silver loads, reports, Gold refreshes and ingestion.

Each job reads its inputs fresh and writes through :mod:`quotelake.plans.lake`;
the ``read_*`` functions return the stored tables. The daily refresh runs
the Silver load, the quality report, the market overview and the coin
performance table in that order and stops at the first failure.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.functions import nan_to_null, safe_date, safe_timestamp, utc_day
from quotelake.operators.gold import MARKET_OVERVIEW_TEMPLATE, coin_performance, market_overview, weekly_performance
from quotelake.operators.quality import QUALITY_REPORT_SQL, day_range, quality_report
from quotelake.operators.silver import (
    BRONZE_TYPED_SQL,
    SILVER_FULL_REBUILD_SQL,
    SILVER_INCREMENTAL_LOAD_SQL,
    backfill_rows,
    new_silver_rows,
    rebuild_silver,
)
from quotelake.plans.lake import (
    Lake,
    LoadResult,
    bronze_rows,
)
from quotelake.schemas import BRONZE_COLUMNS, INGESTED_COLUMNS, KEY
from quotelake.session import saved
from quotelake.sources.landing import last_uploads, opened_batches, published_files, route_file_names, staged_uploads
from quotelake.sources.payloads import check_pages, normalize_pages, page_verdicts, rejected_pages

PUBLISHED = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("dt", T.StringType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
        T.StructField("byte_size", T.LongType(), True),
        T.StructField("uploads", T.LongType(), True),
    ]
)


# ---------------------------------------------------------------- Silver


def load_silver(bronze: DataFrame, lake: Lake, all_history: bool = False) -> LoadResult:
    """Incremental Silver load: append the latest valid row of every key
    Silver lacks. Fails, appending nothing, if a kept row has no readable day;
    a rerun appends nothing. ``all_history`` tells that ``bronze`` is not
    limited to some days, which saves a scan of it."""
    return lake.silver.append(new_silver_rows(bronze, lake.silver.read(), all_history))


def rebuild_silver_table(bronze: DataFrame, lake: Lake) -> LoadResult:
    """Replace Silver with a rebuild from all of Bronze (atomic for readers)."""
    return lake.silver.replace(rebuild_silver(bronze))


def backfill_silver(bronze: DataFrame, lake: Lake) -> list[LoadResult]:
    """Replay one Silver load per UTC landing day, in landing order.

    The replay's outcome is computed in one pass (see
    :func:`quotelake.operators.silver.backfill_rows`) and stored as one load
    per landing day, committed oldest first.
    """
    rows = backfill_rows(bronze, lake.silver.read())
    days = bronze.select(F.to_date("landed_at").cast("string").alias("d")).where("d IS NOT NULL").distinct()
    order = sorted(r.d for r in days.collect())
    return lake.silver.append_many(rows.withColumn("landing_day", F.col("landing_day").cast("string")), "landing_day", order)


# ------------------------------------------------------- reports and Gold


def refresh_quality_report(bronze: DataFrame, lake: Lake) -> int:
    """Replace the daily quality report over raw Bronze."""
    return lake.quality_report.replace(quality_report(bronze)).rows


def refresh_market_overview(
    lake: Lake,
    lo: _dt.date | None = None,
    hi: _dt.date | None = None,
    silver: DataFrame | None = None,
) -> int:
    """Rebuild the market overview from Silver (the lake's, read afresh,
    unless one is given).

    With a day range, only those days are recomputed and written (Silver is
    read for those days only); files of every other day stay as they are.
    """
    silver = lake.silver.read() if silver is None else silver
    if lo is None and hi is None:
        return lake.market_overview.replace(market_overview(silver)).rows
    day = F.col("snapshot_date")
    in_range = F.lit(True)
    if lo is not None:
        in_range = in_range & (day >= F.lit(lo))
    if hi is not None:
        in_range = in_range & (day <= F.lit(hi))
    return lake.market_overview.replace_days(market_overview(silver.where(in_range)), in_range).rows


def restate_silver(bronze: DataFrame, lake: Lake, lo: _dt.date, hi: _dt.date) -> LoadResult:
    """Replace Silver rows of the days [lo, hi] by those a rebuild from Bronze
    would choose, then refresh the overview and coin performance of those days.

    Stored rows whose key has no valid Bronze row stay, as do all other days,
    whose files are not touched. Bronze rows without a readable day are
    ignored. Running it again changes nothing.
    """
    in_range = F.col("snapshot_date").between(F.lit(lo), F.lit(hi))
    rebuilt = rebuild_silver(bronze.where(safe_date("snapshot_date").between(F.lit(lo), F.lit(hi))))
    kept = lake.silver.read().where(in_range).join(rebuilt.select(*KEY), list(KEY), "left_anti")
    result = lake.silver.replace_days(rebuilt.unionByName(kept), in_range)
    refresh_market_overview(lake, lo, hi)
    lake.coin_performance.replace_days(coin_performance(lake.silver.read().where(in_range)), in_range)
    return result


def withdraw_runs(lake: Lake, since: _dt.datetime, until: _dt.datetime) -> int:
    """Take extraction runs from ``since`` until before ``until`` out of the whole lake;
    returns the number of Silver rows they had.

    Their Bronze rows go. Coin-days that Silver has from them get the row a rebuild from
    the remaining Bronze rows would choose, if there is one. Only days with such rows are
    rewritten, in Gold and in Silver, and those left without rows disappear. Silver comes
    last: after a stop part-way it still tells what days to do. Withdrawing again changes
    nothing.
    """
    first, end = F.lit(since), F.lit(until)
    bronze, run = lake.bronze.read(), safe_timestamp("extracted_at")
    found = bronze.where((run >= first) & (run < end)).select("dt").distinct().collect()
    if found:
        touched = F.col("dt").isin([r.dt for r in found if r.dt is not None])
        touched = touched | F.col("dt").isNull() if None in [r.dt for r in found] else touched
        lake.bronze.replace_days(bronze.where(touched & (run.isNull() | (run < first) | (run >= end))), touched)
    stored = lake.silver.read()
    keys = saved(stored.where((F.col("extracted_at") >= first) & (F.col("extracted_at") < end)).select(*KEY), "withdrawn-keys")
    days = sorted(r[0] for r in keys.select("snapshot_date").distinct().collect())
    if not days:
        return 0
    on_days = F.col("snapshot_date").isin(days)
    remaining = lake.bronze.read().where(F.col("snapshot_date").isin([d.isoformat() for d in days]))
    chosen = rebuild_silver(remaining).join(keys, list(KEY), "left_semi")
    rows = saved(stored.where(on_days).join(keys, list(KEY), "left_anti").unionByName(chosen), "remaining-days")
    lake.market_overview.replace_days(market_overview(rows), on_days)
    lake.coin_performance.replace_days(coin_performance(rows), on_days)
    lake.silver.replace_days(rows, on_days)
    return keys.count()


def compact_silver(lake: Lake) -> tuple[int, int]:
    """Rewrite Silver's write folders as one generation; rows before and after."""
    before = lake.silver.read().count()
    return before, lake.silver.compact().rows


def refresh_weekly_performance(lake: Lake, silver: DataFrame | None = None) -> int:
    """Replace the weekly table of coins."""
    silver = lake.silver.read() if silver is None else silver
    return lake.weekly_performance.replace(weekly_performance(silver)).rows


def refresh_coin_performance(lake: Lake, silver: DataFrame | None = None) -> int:
    silver = lake.silver.read() if silver is None else silver
    return lake.coin_performance.replace(coin_performance(silver)).rows


def read_quality_report(lake: Lake) -> DataFrame:
    return lake.quality_report.read()


def read_market_overview(lake: Lake) -> DataFrame:
    return lake.market_overview.read()


def read_coin_performance(lake: Lake) -> DataFrame:
    return lake.coin_performance.read()


@dataclass(frozen=True)
class RefreshResult:
    silver_load: LoadResult
    quality_rows: int
    overview_rows: int
    performance_rows: int


def daily_refresh(bronze: DataFrame, lake: Lake) -> RefreshResult:
    """Silver load, quality report, market overview, coin performance, in
    order. Gold reads Silver afresh after the load; an exception stops the
    sequence where it happens."""
    loaded = load_silver(bronze, lake, all_history=True)
    quality = refresh_quality_report(bronze, lake)
    overview = refresh_market_overview(lake)
    performance = refresh_coin_performance(lake)
    return RefreshResult(loaded, quality, overview, performance)


def incremental_refresh(bronze: DataFrame, lake: Lake, lo, hi) -> RefreshResult:
    """The daily refresh restricted to the Bronze day partitions in [lo, hi]
    and to those not named after a real day, which belong to no range.

    Silver loads from those partitions only. The quality report, overview and
    coin performance are recomputed for the snapshot days those rows carry —
    Bronze is read again for just those days (an ``IN`` filter on the day
    text that reaches the scan), so rows of the same day landed under another
    partition still count — and every other day stays as stored.
    When the range holds rows with an unreadable day, that NULL day is
    recomputed from every unreadable row of Bronze. Run after a full refresh
    of the earlier partitions, it leaves the same tables as one
    :func:`daily_refresh` over all of Bronze whenever no coin-day has valid
    rows on both sides of ``lo``.
    """
    undated = bronze.where(F.try_to_date("dt", "yyyy-MM-dd").isNull())
    recent = day_range(bronze, lo, hi).unionByName(undated)
    loaded = load_silver(recent, lake)
    typed = safe_date("snapshot_date")
    # One row: the distinct readable days (at most one per calendar day) and
    # whether any day is unreadable.
    summary = recent.agg(
        F.collect_set(typed).alias("days"), F.max(typed.isNull()).alias("null_day")
    ).first()
    days = sorted(summary.days or [])
    null_day = bool(summary.null_day)
    texts = [d.isoformat() for d in days]
    same_days = bronze.where(
        F.col("snapshot_date").isin(texts) | (typed.isNull() if null_day else F.lit(False))
    )
    quality = lake.quality_report.replace_days(quality_report(same_days)).rows
    silver = lake.silver.read().where(F.col("snapshot_date").isin(days))
    overview = lake.market_overview.replace_days(market_overview(silver)).rows
    performance = lake.coin_performance.replace_days(coin_performance(silver)).rows
    return RefreshResult(loaded, quality, overview, performance)


# ------------------------------------------------------------- ingestion


@dataclass(frozen=True)
class IngestResult:
    rows_written: int


def _not_yet_stored(pages: DataFrame, lake: Lake) -> DataFrame:
    """Pages neither in committed Bronze nor in the quarantine.

    Bronze is read only for the days the pages can land on: the distinct run
    days of the incoming pages (one per calendar day at most) become a
    partition filter on ``dt``; pages without a readable clock land on the NULL
    day. Whether the stored ids are broadcast is left
    to adaptive execution, which measures them first.
    """
    found = pages.select(utc_day(safe_timestamp("run_clock")).alias("dt")).distinct().collect()
    days = sorted(r.dt for r in found if r.dt is not None)
    on_days = F.col("dt").isin(days)
    if len(days) < len(found):
        on_days = on_days | F.col("dt").isNull()
    stored = (
        lake.bronze.read()
        .where(on_days)
        .select("payload_id")
        .unionByName(lake.rejected_pages.read().select("payload_id"))
        .where(F.col("payload_id").isNotNull())
        .distinct()
    )
    return pages.join(stored, "payload_id", "left_anti")


def validate_pages(payloads: DataFrame, lake: Lake) -> DataFrame:
    """Check every landed page and add the rejected ones not quarantined yet
    to the quarantine. Returns the verdict of every page (a plan over the
    landed pages, evaluated when used)."""
    lake.rejected_pages.append(rejected_pages(check_pages(_not_yet_stored(payloads, lake))))
    return page_verdicts(check_pages(payloads))


def ingest_pages(payloads: DataFrame, lake: Lake) -> IngestResult:
    """Validate landed pages, append the rows of accepted pages to Bronze
    under ``dt=<snapshot_date>`` and quarantine rejected ones.

    Each page lands once in exactly one of the two tables: pages already in
    either are skipped, Bronze is committed before the quarantine, and a write
    that stopped part-way is invisible. Rerunning over the same pages, or
    after a failure, adds nothing twice. Only pages not stored yet are parsed,
    once, and kept (memory, spilling to disk) for both writes.
    """
    fresh = check_pages(_not_yet_stored(payloads, lake)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = lake.bronze.append(bronze_rows(normalize_pages(fresh))).rows
        lake.rejected_pages.append(rejected_pages(fresh))
    finally:
        fresh.unpersist()
    return IngestResult(rows)


def read_ingested(lake: Lake) -> DataFrame:
    """Bronze rows that came from landed pages, in the ingest column order."""
    rows = lake.bronze.read()
    return rows.where(F.col("payload_id").isNotNull()).withColumn("batch_file", F.col("source_file")).select(
        *INGESTED_COLUMNS
    )


def rows_written_per_batch(lake: Lake) -> DataFrame:
    """Rows each batch file (and each of its pages) put in Bronze, from the
    committed rows themselves."""
    return (
        lake.bronze.read()
        .where(F.col("payload_id").isNotNull())
        .groupBy("source_file", "payload_id")
        .agg(F.count(F.lit(1)).alias("rows_written"))
    )


def read_rejected_pages(lake: Lake) -> DataFrame:
    return lake.rejected_pages.read()


def publish_listing(listing: DataFrame, lake: Lake) -> int:
    """Publish staged batch files by the day in their names; returns how many
    uploads were added.

    Rejected names stay out. Uploads are only ever added, those already
    published (same name and landing time) being skipped, so listings may come
    in any order and again; :func:`read_published` takes each name's latest.
    """
    uploads = route_file_names(listing).where("accepted").select(*lake.uploads.columns)
    return lake.uploads.append(_new_uploads(uploads, lake.uploads.read(), "file_name")).rows


def _new_uploads(rows: DataFrame, stored: DataFrame, name: str) -> DataFrame:
    """Rows of uploads that ``stored`` lacks, looked up on their days only."""
    days = [r.dt for r in rows.select("dt").distinct().collect()]
    known = stored.where(F.col("dt").isin(days)).select("dt", name, "landed_at").distinct()
    return rows.join(known, ["dt", name, "landed_at"], "left_anti")


def publish_uploads(uploads: DataFrame, lake: Lake) -> int:
    """Publish uploaded batch files (``upload_id``, ``file_name``, ``uploaded_at``,
    ``content``) into Bronze under the day in their names; returns rows written.

    Every upload is recorded, those with a rejected name too, and the last of a name
    counts, even if it is empty (see :func:`read_published_batches`). So uploads may
    come in any order, in several rounds and again. Only files that are the last of
    their name so far are opened. Rows are written before the record: after a stop
    between the two, a rerun finds them in Bronze.
    """
    listed = route_file_names(uploads.select("upload_id", "file_name", "uploaded_at"))
    known = lake.batch_uploads.read()
    fresh = saved(listed.join(known.select("upload_id"), "upload_id", "left_anti").select(*known.columns), "new-uploads")
    wanted = fresh.join(last_uploads(known.unionByName(fresh)), "upload_id", "left_semi")
    days = [r.dt for r in wanted.select("dt").distinct().collect()]
    written = lake.bronze.read().where(F.col("dt").isin(days)).select("upload_id").where("upload_id IS NOT NULL").distinct()
    wanted = wanted.join(written, "upload_id", "left_anti").select("upload_id", "dt")
    rows = opened_batches(uploads.join(wanted, "upload_id"))
    count = lake.bronze.append(rows.withColumn("payload_id", F.lit(None).cast("long"))).rows
    lake.batch_uploads.append(fresh)
    return count


def read_published_batches(lake: Lake) -> DataFrame:
    """Bronze rows of published batch files: those of each name's last upload."""
    return lake.bronze.read().join(last_uploads(lake.batch_uploads.read()), "upload_id", "left_semi").select(*BRONZE_COLUMNS)


def publish_staged_files(spark, staging_path: str, lake: Lake) -> int:
    """Publish the batch files in a staging folder whose names pass the check."""
    return publish_uploads(staged_uploads(spark, staging_path), lake)


def read_published(lake: Lake) -> DataFrame:
    """Published files: one row per name, its latest upload."""
    return published_files(lake.uploads.read()).select(*PUBLISHED.names)


def quarantine_rows(rejected: DataFrame, lake: Lake) -> int:
    """Replace the quarantine of Bronze rows the validity rule discards (it
    describes all of Bronze, so a rerun leaves the same table)."""
    return lake.rejected_rows.replace(rejected).rows


def read_quarantined_rows(lake: Lake) -> DataFrame:
    return lake.rejected_rows.read()


# ------------------------------------------------------------ acceptance


def acceptance_checks(bronze: DataFrame, lake: Lake) -> DataFrame:
    """One row per check after a refresh: check name, passed, failing count.

    Silver grain and validity, one overview row per Silver day, bitcoin
    dominance within [45, 60], and a second load appending nothing.
    """
    silver = lake.silver.read()
    overview = read_market_overview(lake)

    def check(name: str, failing: DataFrame) -> DataFrame:
        return failing.select(F.lit(name).alias("check"), F.coalesce(F.col("failing"), F.lit(0)).cast("long").alias("failing"))

    key_unique = silver.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n")).agg(
        (F.sum("n") - F.count(F.lit(1))).alias("failing")
    )
    key_not_null = silver.agg(
        F.count_if(F.col("coin_id").isNull() | F.col("snapshot_date").isNull()).alias("failing")
    )
    price = nan_to_null("current_price")
    price_positive = silver.agg(F.count_if(price.isNull() | (price <= 0)).alias("failing"))
    silver_days = silver.select("snapshot_date").distinct().withColumn("in_silver", F.lit(True))
    overview_days = overview.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("n"))
    # Silver days without exactly one overview row count once each; overview
    # rows for days Silver lacks count one per row.
    one_per_day = silver_days.join(overview_days, "snapshot_date", "full_outer").agg(
        F.sum(
            F.when(F.col("in_silver").isNull(), F.col("n"))
            .when(F.col("n").isNull() | (F.col("n") != 1), F.lit(1))
            .otherwise(F.lit(0))
        ).alias("failing")
    )
    btc = F.col("btc_dominance_pct")
    plausible = overview.agg(F.count_if(btc.isNull() | (btc < 45) | (btc > 60)).alias("failing"))
    rerun = new_silver_rows(bronze, silver, all_history=True).agg(F.count(F.lit(1)).alias("failing"))
    parts = [
        check("silver_key_unique", key_unique),
        check("silver_key_not_null", key_not_null),
        check("silver_price_positive", price_positive),
        check("overview_one_row_per_day", one_per_day),
        check("btc_dominance_plausible", plausible),
        check("rerun_adds_nothing", rerun),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check", (F.col("failing") == 0).alias("passed"), "failing")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the refresh jobs, over views ``bronze_markets``
# and ``silver_markets``; tests compare the jobs with it.

# Silver after one incremental load: the stored rows plus the appended ones.
LOADED_SILVER_SQL = f"""
(SELECT * FROM silver_markets UNION ALL SELECT * FROM ({SILVER_INCREMENTAL_LOAD_SQL}))
"""

# The overview a daily refresh leaves: the overview of loaded Silver.
DAILY_REFRESH_SQL = MARKET_OVERVIEW_TEMPLATE.format(silver=LOADED_SILVER_SQL)

# Overview days 2024-03-10 .. 2024-03-20 after the late load.
GOLD_PARTIAL_REFRESH_SQL = f"""
SELECT * FROM ({DAILY_REFRESH_SQL})
WHERE snapshot_date BETWEEN DATE '2024-03-10' AND DATE '2024-03-20'
"""

# Keys held by loaded Silver and a full rebuild whose rows differ.
SILVER_REBUILD_DIFF_SQL = f"""
SELECT s.coin_id, s.snapshot_date, s.extracted_at AS stored_extracted_at,
  r.extracted_at AS rebuilt_extracted_at, s.current_price AS stored_price,
  r.current_price AS rebuilt_price
FROM {LOADED_SILVER_SQL} s
JOIN ({SILVER_FULL_REBUILD_SQL}) r USING (coin_id, snapshot_date)
WHERE row(s.symbol, s.name, s.current_price, s.market_cap, s.market_cap_rank, s.total_volume,
          s.high_24h, s.low_24h, s.price_change_pct_24h, s.price_change_pct_7d,
          s.price_change_pct_30d, s.circulating_supply, s.total_supply, s.max_supply, s.ath,
          s.ath_change_percentage, s.atl, s.atl_change_percentage, s.last_updated, s.extracted_at)
  IS DISTINCT FROM
      row(r.symbol, r.name, r.current_price, r.market_cap, r.market_cap_rank, r.total_volume,
          r.high_24h, r.low_24h, r.price_change_pct_24h, r.price_change_pct_7d,
          r.price_change_pct_30d, r.circulating_supply, r.total_supply, r.max_supply, r.ath,
          r.ath_change_percentage, r.atl, r.atl_change_percentage, r.last_updated, r.extracted_at)
"""

# The overview of Silver rebuilt straight from Bronze.
OVERVIEW_FROM_BRONZE_SQL = MARKET_OVERVIEW_TEMPLATE.format(silver=f"({SILVER_FULL_REBUILD_SQL})")

# Bronze rows of day partitions 2024-03-15 .. 2024-03-31 that a load appends.
SILVER_DAY_RANGE_LOAD_SQL = SILVER_INCREMENTAL_LOAD_SQL.replace(
    "FROM bronze_markets",
    "FROM (SELECT * FROM bronze_markets WHERE TRY_STRPTIME(dt, '%Y-%m-%d') "
    "BETWEEN DATE '2024-03-15' AND DATE '2024-03-31')",
)

# The checks after a Silver load and overview refresh.
ACCEPTANCE_CHECKS_SQL = f"""
WITH s AS (SELECT * FROM {LOADED_SILVER_SQL}),
o AS ({DAILY_REFRESH_SQL}),
sd AS (SELECT DISTINCT snapshot_date FROM s),
od AS (SELECT snapshot_date, COUNT(*) AS n FROM o GROUP BY snapshot_date),
r AS ({SILVER_FULL_REBUILD_SQL}),
c AS (
  SELECT 'silver_key_unique' AS name,
    (SELECT COUNT(*) FROM s) - (SELECT COUNT(*) FROM (SELECT DISTINCT coin_id, snapshot_date FROM s)) AS failing
  UNION ALL
  SELECT 'silver_key_not_null', (SELECT count_if(coin_id IS NULL OR snapshot_date IS NULL) FROM s)
  UNION ALL
  SELECT 'silver_price_positive',
    (SELECT count_if(current_price IS NULL OR isnan(current_price) OR current_price <= 0) FROM s)
  UNION ALL
  SELECT 'overview_one_row_per_day',
    (SELECT coalesce(sum(CASE WHEN sd.snapshot_date IS NULL THEN od.n
                              WHEN od.n IS NULL OR od.n <> 1 THEN 1 ELSE 0 END), 0)
     FROM sd FULL OUTER JOIN od ON sd.snapshot_date = od.snapshot_date)
  UNION ALL
  SELECT 'btc_dominance_plausible',
    (SELECT count_if(btc_dominance_pct IS NULL OR btc_dominance_pct < 45 OR btc_dominance_pct > 60) FROM o)
  UNION ALL
  SELECT 'rerun_adds_nothing',
    (SELECT COUNT(*) FROM r WHERE NOT EXISTS (
       SELECT 1 FROM s WHERE s.coin_id = r.coin_id AND s.snapshot_date = r.snapshot_date))
)
SELECT name AS "check", failing = 0 AS passed, CAST(failing AS BIGINT) AS failing FROM c
"""

# Silver after one load per landing day, in landing order: for each key not
# stored yet, the newest valid row among those landed on the key's first UTC
# landing day (ties as the load breaks them), plus the stored rows.
_TYPED_WITH_LANDING_SQL = BRONZE_TYPED_SQL.replace(
    "  source_file\nFROM bronze_markets", "  source_file, landed_at\nFROM bronze_markets"
)
SILVER_BACKFILL_BY_LANDING_DAY_SQL = f"""
WITH v AS (
  SELECT *, CAST(timezone('UTC', landed_at) AS DATE) AS landing_day
  FROM ({_TYPED_WITH_LANDING_SQL}) WHERE valid
),
first_day AS (
  SELECT coin_id, snapshot_date, min(landing_day) AS d0 FROM v GROUP BY coin_id, snapshot_date
),
ranked AS (
  SELECT v.*, row_number() OVER (
    PARTITION BY v.coin_id, v.snapshot_date ORDER BY extracted_at DESC NULLS LAST,
      symbol DESC NULLS LAST, name DESC NULLS LAST, current_price DESC NULLS LAST,
      market_cap DESC NULLS LAST, market_cap_rank DESC NULLS LAST, total_volume DESC NULLS LAST,
      high_24h DESC NULLS LAST, low_24h DESC NULLS LAST, price_change_pct_24h DESC NULLS LAST,
      price_change_pct_7d DESC NULLS LAST, price_change_pct_30d DESC NULLS LAST,
      circulating_supply DESC NULLS LAST, total_supply DESC NULLS LAST,
      max_supply DESC NULLS LAST, ath DESC NULLS LAST, ath_change_percentage DESC NULLS LAST,
      atl DESC NULLS LAST, atl_change_percentage DESC NULLS LAST,
      last_updated DESC NULLS LAST) AS rn
  FROM v JOIN first_day f
    ON v.coin_id = f.coin_id AND v.snapshot_date = f.snapshot_date AND v.landing_day = f.d0
)
SELECT * FROM silver_markets
UNION ALL
SELECT coin_id, symbol, name, current_price, market_cap, market_cap_rank, total_volume,
  high_24h, low_24h, price_change_pct_24h, price_change_pct_7d, price_change_pct_30d,
  circulating_supply, total_supply, max_supply, ath, ath_change_percentage, atl,
  atl_change_percentage, last_updated, extracted_at, snapshot_date
FROM ranked r
WHERE rn = 1 AND NOT EXISTS (
  SELECT 1 FROM silver_markets s WHERE s.coin_id = r.coin_id AND s.snapshot_date = r.snapshot_date)
"""

# Both daily reports side by side after one load per landing day.
REPORTS_FROM_NEW_ROWS_SQL = f"""
SELECT coalesce(q.snapshot_date, o.snapshot_date) AS snapshot_date,
  q.* EXCLUDE (snapshot_date), o.* EXCLUDE (snapshot_date)
FROM ({QUALITY_REPORT_SQL}) q
FULL JOIN ({MARKET_OVERVIEW_TEMPLATE.format(silver=f"({SILVER_BACKFILL_BY_LANDING_DAY_SQL})")}) o
  ON q.snapshot_date = o.snapshot_date
"""

# The overview after runs of 2024-03-18T10:15Z to 2024-03-23T10:15Z are withdrawn.
_IN_RUNS = "{0} >= TIMESTAMPTZ '2024-03-18 10:15:00+00' AND {0} < TIMESTAMPTZ '2024-03-23 10:15:00+00'"
_REMAINING_SQL = SILVER_FULL_REBUILD_SQL.replace(
    "FROM bronze_markets",
    f"FROM (SELECT * FROM bronze_markets WHERE NOT coalesce({_IN_RUNS.format('TRY_CAST(extracted_at AS TIMESTAMPTZ)')}, false))",
)
WITHDRAWN_RUNS_SQL = MARKET_OVERVIEW_TEMPLATE.format(
    silver=f"""(
WITH s AS (SELECT * FROM {LOADED_SILVER_SQL}),
f AS (SELECT coin_id, snapshot_date FROM s WHERE {_IN_RUNS.format("extracted_at")})
SELECT * FROM s WHERE NOT coalesce({_IN_RUNS.format("extracted_at")}, false)
UNION ALL
SELECT r.* FROM ({_REMAINING_SQL}) r SEMI JOIN f USING (coin_id, snapshot_date))"""
)
