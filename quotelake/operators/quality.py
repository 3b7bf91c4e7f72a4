"""Data-quality reports over raw Bronze.

All of them read Bronze as landed, invalid and repeated rows included, and
reduce it with map-side partial aggregation before any shuffle, so a day or a
batch holding a large share of the rows costs no more than any other.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions import hours_between, nan_to_null, safe_date, safe_timestamp
from quotelake.schemas import BRONZE_COLUMNS, QUALITY_PARTS, QUALITY_REPORT


def quality_report(bronze: DataFrame) -> DataFrame:
    """Per snapshot day (typed; malformed days form one NULL group): rows,
    rows with a NULL, NaN or non-positive price, rows minus distinct non-NULL
    ids, and the price range ignoring NULL and NaN."""
    price = nan_to_null("current_price")
    return (
        bronze.select(safe_date("snapshot_date").alias("snapshot_date"), "coin_id", price.alias("price"))
        .groupBy("snapshot_date")
        .agg(
            F.count(F.lit(1)).alias("rows_loaded"),
            F.count_if(F.col("price").isNull() | (F.col("price") <= 0)).alias("null_price_count"),
            (F.count(F.lit(1)) - F.count_distinct("coin_id")).alias("duplicates_detected"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .select(*QUALITY_REPORT.names)
    )


def quality_parts(rows: DataFrame, load: str) -> DataFrame:
    """What the rows of each load (``snapshot_date``, ``price``) add to the quality
    report of each day, but for distinct coins, which do not add up."""
    aggs = [
        F.count(F.lit(1)).alias("rows_loaded"),
        F.count_if(F.col("price").isNull() | (F.col("price") <= 0)).alias("null_price_count"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    ]
    return rows.groupBy(F.col(load).alias("counted"), "snapshot_date").agg(*aggs).select(*QUALITY_PARTS.names)


def merged_quality(parts: DataFrame) -> DataFrame:
    """Parts of each day merged."""
    return parts.groupBy("snapshot_date").agg(
        F.sum("rows_loaded").alias("rows_loaded"),
        F.sum("null_price_count").alias("null_price_count"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    )


def quality_anomalies(report: DataFrame, drop_ratio: float = 0.2) -> DataFrame:
    """Days whose row count fell by more than ``drop_ratio`` or whose bad-price
    count rose against the previous reported day.

    The window runs over the daily report, one row per calendar day, which
    stays a few thousand rows however large Bronze grows.
    """
    w = Window.orderBy("snapshot_date")
    # Exact decimal share, so a fall of exactly ``drop_ratio`` is no drop.
    keep = F.lit(Decimal(1) - Decimal(repr(float(drop_ratio))))
    days = report.where(F.col("snapshot_date").isNotNull()).select(
        "snapshot_date", "rows_loaded", "null_price_count"
    )
    with_prev = days.select(
        "*",
        F.lag("snapshot_date").over(w).alias("prev_date"),
        F.lag("rows_loaded").over(w).alias("prev_rows_loaded"),
        F.lag("null_price_count").over(w).alias("prev_null_price_count"),
    )
    return with_prev.where(F.col("prev_date").isNotNull()).select(
        "snapshot_date",
        "prev_date",
        "rows_loaded",
        "prev_rows_loaded",
        "null_price_count",
        "prev_null_price_count",
        (F.col("rows_loaded") < keep * F.col("prev_rows_loaded")).alias("rows_drop"),
        (F.col("null_price_count") > F.col("prev_null_price_count")).alias("null_rise"),
    )


def _median(values: Column) -> Column:
    """Median of an array, the mean of the two middle values if it has an even size."""
    ordered, n = F.array_sort(values), F.size(values)
    low, high = F.floor((n - 1) / 2).cast("int"), F.floor(n / 2).cast("int")
    return F.when(n > 0, (F.get(ordered, low) + F.get(ordered, high)) / 2)


def _apart(values: Column, usual: Column) -> Column:
    return F.transform(values, lambda x: F.abs(x - usual))


def baseline_anomalies(report: DataFrame, days: int = 14, least: int = 7, limit: float = 4.0) -> DataFrame:
    """Days whose row count is far below, or bad-price count far above, the usual level.

    The usual level is the median of up to ``days`` reported days before, and what is far
    is measured by their median deviation from it, so one odd day hardly moves either.
    Days with fewer than ``least`` days before them are left out. The window runs over
    the daily report, one row per calendar day.
    """
    before = Window.orderBy("snapshot_date").rowsBetween(-days, -1)
    counts = {"rows": "rows_loaded", "bad_prices": "null_price_count"}
    known = report.where(F.col("snapshot_date").isNotNull()).select(
        "snapshot_date", *counts.values(), *[F.collect_list(c).over(before).alias(f"{name}_before") for name, c in counts.items()]
    ).where(F.size("rows_before") >= least)
    for name in counts:
        known = known.withColumn(f"{name}_median", _median(F.col(f"{name}_before")))
        known = known.withColumn(f"{name}_deviation", _median(_apart(F.col(f"{name}_before"), F.col(f"{name}_median"))))
    return known.select(
        "snapshot_date",
        "rows_loaded",
        "rows_median",
        "rows_deviation",
        "null_price_count",
        "bad_prices_median",
        "bad_prices_deviation",
        (F.col("rows_loaded") < F.col("rows_median") - limit * F.col("rows_deviation")).alias("rows_drop"),
        (F.col("null_price_count") > F.col("bad_prices_median") + limit * F.col("bad_prices_deviation")).alias("bad_prices_rise"),
    )


def latest_upload_per_file(bronze: DataFrame) -> DataFrame:
    """(source_file, landed_at) of each batch file's last upload: one row per
    file, reduced map-side."""
    return bronze.groupBy("source_file").agg(F.max("landed_at").alias("landed_at"))


def retry_dedupe(bronze: DataFrame) -> DataFrame:
    """Bronze as a lake that overwrites re-uploaded files holds it: rows of
    each file's last upload only; repeats inside one upload stay.

    A semi join against the per-file latest upload; adaptive execution
    broadcasts the per-file table when its measured size is small and falls
    back to a shuffled join when it is not.
    """
    return bronze.join(latest_upload_per_file(bronze), ["source_file", "landed_at"], "left_semi").select(
        *BRONZE_COLUMNS
    )


def duplicate_rows_report(bronze: DataFrame) -> DataFrame:
    """Per Bronze day partition: rows, exact repeats, rows from superseded
    uploads, runs, and coins seen in two or more runs."""
    distinct_rows = bronze.groupBy(*BRONZE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    latest = latest_upload_per_file(bronze).withColumnRenamed("landed_at", "last_landed_at")
    per_dt = (
        distinct_rows.join(latest, "source_file", "left")
        .groupBy("dt")
        .agg(
            F.sum("n").alias("rows"),
            (F.sum("n") - F.count(F.lit(1))).alias("exact_repeats"),
            F.coalesce(F.sum(F.when(F.col("landed_at") < F.col("last_landed_at"), F.col("n"))), F.lit(0)).alias(
                "reupload_rows"
            ),
        )
    )
    runs = bronze.groupBy("dt").agg(F.count_distinct("extracted_at").alias("runs"))
    multi = (
        bronze.where(F.col("coin_id").isNotNull())
        .groupBy("dt", "coin_id")
        .agg(F.count_distinct("extracted_at").alias("n_runs"))
        .groupBy("dt")
        .agg(F.count_if(F.col("n_runs") >= 2).alias("multi_run_coins"))
    )
    return (
        per_dt.join(runs, "dt", "left")
        .join(multi, "dt", "left")
        .select(
            "dt",
            F.col("rows").cast("long").alias("rows"),
            F.col("exact_repeats").cast("long").alias("exact_repeats"),
            F.col("reupload_rows").cast("long").alias("reupload_rows"),
            F.coalesce("runs", F.lit(0)).cast("long").alias("runs"),
            F.coalesce("multi_run_coins", F.lit(0)).cast("long").alias("multi_run_coins"),
        )
    )


def late_arrivals(bronze: DataFrame, hours: float = 24.0) -> DataFrame:
    """Per day partition: rows, rows landed more than ``hours`` after their
    run, and the largest lag (rows with an unreadable run clock have none)."""
    lag = hours_between("landed_at", safe_timestamp("extracted_at"))
    return (
        bronze.select("dt", lag.alias("lag"))
        .groupBy("dt")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("lag") > F.lit(float(hours))).alias("late_rows"),
            F.max("lag").alias("max_lag_hours"),
        )
    )


def approx_distinct_coins_per_day(bronze: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day partition: HyperLogLog++ estimate of distinct coin ids (about
    1% relative error) and the exact row count. Its state is a fixed-size
    sketch, so it stays cheap on very large histories."""
    return bronze.groupBy("dt").agg(
        F.approx_count_distinct("coin_id", rsd).cast("long").alias("approx_coins"),
        F.count(F.lit(1)).alias("rows"),
    )


def batch_summary(bronze: DataFrame) -> DataFrame:
    """Per batch file: run clock, uploads, rows of the first upload, distinct
    coins, first and last landing, and hours from run to first landing."""
    uploads = bronze.groupBy("source_file", "landed_at").agg(
        F.count(F.lit(1)).alias("n"), F.min("extracted_at").alias("extracted_at")
    )
    per_file = uploads.groupBy("source_file").agg(
        F.min("extracted_at").alias("extracted_at"),
        F.count(F.lit(1)).alias("uploads"),
        F.min_by("n", "landed_at").alias("rows_per_upload"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    coins = (
        bronze.where(F.col("coin_id").isNotNull())
        .groupBy("source_file")
        .agg(F.count_distinct("coin_id").alias("distinct_coins"))
    )
    return per_file.join(coins, "source_file", "left").select(
        "source_file",
        "extracted_at",
        "uploads",
        "rows_per_upload",
        F.coalesce("distinct_coins", F.lit(0)).cast("long").alias("distinct_coins"),
        "first_landed_at",
        "last_landed_at",
        hours_between("first_landed_at", safe_timestamp("extracted_at")).alias("lateness_hours"),
    )


def _as_date(value: str | _dt.date) -> _dt.date:
    return value if isinstance(value, _dt.date) else _dt.date.fromisoformat(value)


def day_range(bronze: DataFrame, lo: str | _dt.date, hi: str | _dt.date) -> DataFrame:
    """Bronze rows whose day partition ``dt`` lies in [lo, hi].

    The string bounds reach the scan (partition filters on a partitioned lake,
    pushed filters on a flat file); the date check then drops anything that is
    not a real day in range.
    """
    lo_d, hi_d = _as_date(lo), _as_date(hi)
    in_range = (F.col("dt") >= F.lit(lo_d.isoformat())) & (F.col("dt") <= F.lit(hi_d.isoformat()))
    as_date = F.try_to_date("dt", "yyyy-MM-dd")
    return bronze.where(in_range & as_date.between(F.lit(lo_d), F.lit(hi_d)))


def missing_snapshot_days(bronze: DataFrame) -> DataFrame:
    """Calendar days between the first and last Bronze day partition with no
    rows at all. The calendar is generated from the two bounds; it has one row
    per day of history."""
    present = bronze.select(F.try_to_date("dt", "yyyy-MM-dd").alias("day")).where("day IS NOT NULL").distinct()
    calendar = present.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("day")
    )
    return calendar.join(present, "day", "left_anti")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over a view ``bronze_markets``; tests compare the
# DataFrame jobs above with it.

QUALITY_REPORT_SQL = r"""
WITH b AS (
  SELECT CASE WHEN regexp_full_match(snapshot_date, '\d{4}-\d{2}-\d{2}')
              THEN CAST(TRY_STRPTIME(snapshot_date, '%Y-%m-%d') AS DATE) END AS snapshot_date,
    coin_id,
    CASE WHEN isnan(current_price) THEN NULL ELSE current_price END AS price
  FROM bronze_markets
)
SELECT snapshot_date,
  CAST(COUNT(*) AS BIGINT) AS rows_loaded,
  CAST(count_if(price IS NULL OR price <= 0) AS BIGINT) AS null_price_count,
  CAST(COUNT(*) - COUNT(DISTINCT coin_id) AS BIGINT) AS duplicates_detected,
  min(price) AS min_price, max(price) AS max_price
FROM b GROUP BY snapshot_date
"""

QUALITY_ANOMALIES_SQL = f"""
WITH r AS ({QUALITY_REPORT_SQL}),
l AS (
  SELECT snapshot_date, rows_loaded, null_price_count,
    lag(snapshot_date) OVER w AS prev_date,
    lag(rows_loaded) OVER w AS prev_rows_loaded,
    lag(null_price_count) OVER w AS prev_null_price_count
  FROM r WHERE snapshot_date IS NOT NULL
  WINDOW w AS (ORDER BY snapshot_date)
)
SELECT snapshot_date, prev_date, rows_loaded, prev_rows_loaded, null_price_count,
  prev_null_price_count,
  rows_loaded < (1 - 0.2) * prev_rows_loaded AS rows_drop,
  null_price_count > prev_null_price_count AS null_rise
FROM l WHERE prev_date IS NOT NULL
"""

BASELINE_ANOMALIES_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (ORDER BY snapshot_date) AS n FROM ({QUALITY_REPORT_SQL}) WHERE snapshot_date IS NOT NULL
),
m AS (
  SELECT a.n, count(*) AS days, median(b.rows_loaded) AS rows_median, median(b.null_price_count) AS bad_median
  FROM r a JOIN r b ON b.n BETWEEN a.n - 14 AND a.n - 1 GROUP BY a.n
),
d AS (
  SELECT m.n, median(abs(b.rows_loaded - rows_median)) AS rows_deviation, median(abs(b.null_price_count - bad_median)) AS bad_deviation
  FROM m JOIN r b ON b.n BETWEEN m.n - 14 AND m.n - 1 GROUP BY m.n
)
SELECT snapshot_date, rows_loaded, rows_median, rows_deviation, null_price_count, bad_median, bad_deviation,
  rows_loaded < rows_median - 4 * rows_deviation, null_price_count > bad_median + 4 * bad_deviation
FROM r JOIN m USING (n) JOIN d USING (n) WHERE days >= 7
"""

BRONZE_RETRY_DEDUPE_SQL = """
SELECT b.* FROM bronze_markets b
JOIN (SELECT source_file, max(landed_at) AS landed_at FROM bronze_markets GROUP BY source_file) m
  ON b.source_file = m.source_file AND b.landed_at = m.landed_at
"""

DUPLICATE_ROWS_REPORT_SQL = """
WITH m AS (SELECT source_file, max(landed_at) AS last_landed_at FROM bronze_markets GROUP BY source_file),
per_dt AS (
  SELECT dt, CAST(COUNT(*) AS BIGINT) AS rows,
    CAST(count_if(b.landed_at < m.last_landed_at) AS BIGINT) AS reupload_rows,
    CAST(COUNT(DISTINCT extracted_at) AS BIGINT) AS runs
  FROM bronze_markets b JOIN m USING (source_file) GROUP BY dt
),
d AS (SELECT dt, CAST(COUNT(*) AS BIGINT) AS distinct_rows FROM (SELECT DISTINCT * FROM bronze_markets) GROUP BY dt),
mr AS (
  SELECT dt, CAST(count_if(n >= 2) AS BIGINT) AS multi_run_coins FROM (
    SELECT dt, coin_id, COUNT(DISTINCT extracted_at) AS n FROM bronze_markets
    WHERE coin_id IS NOT NULL GROUP BY dt, coin_id) GROUP BY dt
)
SELECT p.dt, p.rows, p.rows - d.distinct_rows AS exact_repeats, p.reupload_rows, p.runs,
  coalesce(mr.multi_run_coins, 0) AS multi_run_coins
FROM per_dt p JOIN d USING (dt) LEFT JOIN mr USING (dt)
"""

LATE_ARRIVALS_SQL = r"""
WITH b AS (
  SELECT dt,
    (epoch_us(landed_at) - epoch_us(
       CASE WHEN regexp_full_match(extracted_at,
              '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}(:?\d{2})?)?')
            THEN TRY_CAST(extracted_at AS TIMESTAMPTZ) END)) / 3600000000.0 AS lag
  FROM bronze_markets
)
SELECT dt, CAST(COUNT(*) AS BIGINT) AS rows, CAST(count_if(lag > 24) AS BIGINT) AS late_rows,
  max(lag) AS max_lag_hours
FROM b GROUP BY dt
"""

BRONZE_BATCH_SUMMARY_SQL = r"""
WITH u AS (
  SELECT source_file, landed_at, COUNT(*) AS n, min(extracted_at) AS extracted_at
  FROM bronze_markets GROUP BY source_file, landed_at
),
f AS (
  SELECT source_file, min(extracted_at) AS extracted_at, CAST(COUNT(*) AS BIGINT) AS uploads,
    CAST(arg_min(n, landed_at) AS BIGINT) AS rows_per_upload,
    min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
  FROM u GROUP BY source_file
),
c AS (
  SELECT source_file, CAST(COUNT(DISTINCT coin_id) AS BIGINT) AS distinct_coins
  FROM bronze_markets GROUP BY source_file
)
SELECT f.source_file, f.extracted_at, f.uploads, f.rows_per_upload, c.distinct_coins,
  f.first_landed_at, f.last_landed_at,
  (epoch_us(f.first_landed_at) - epoch_us(
     CASE WHEN regexp_full_match(f.extracted_at,
            '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}(:?\d{2})?)?')
          THEN TRY_CAST(f.extracted_at AS TIMESTAMPTZ) END)) / 3600000000.0 AS lateness_hours
FROM f JOIN c USING (source_file)
"""

BRONZE_DAY_RANGE_SCAN_SQL = """
SELECT * FROM bronze_markets
WHERE TRY_STRPTIME(dt, '%Y-%m-%d') BETWEEN DATE '2024-04-01' AND DATE '2024-04-07'
"""

MISSING_SNAPSHOT_DAYS_SQL = """
WITH days AS (SELECT DISTINCT CAST(TRY_STRPTIME(dt, '%Y-%m-%d') AS DATE) AS day FROM bronze_markets),
cal AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM days
)
SELECT day FROM cal WHERE day NOT IN (SELECT day FROM days WHERE day IS NOT NULL)
"""
