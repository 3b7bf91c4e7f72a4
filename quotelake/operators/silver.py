"""Bronze to Silver: validity, typing, latest snapshot per coin and day.

Silver holds one row per (coin_id, snapshot_date). A load validates Bronze
rows first (a row with no id or with a price that is NULL, NaN, zero or
negative is dropped), types the time columns, keeps the newest extraction of
each key, and appends only keys Silver lacks: stored rows never change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions import (
    is_valid_row,
    nan_to_null,
    not_null_guard,
    safe_date,
    safe_timestamp,
    validity_flag,
)
from quotelake.operators.relational import first_per_group, new_keys_only
from quotelake.schemas import DOUBLE_COLUMNS, KEY, MARKET_COLUMNS, SILVER_COLUMNS

NULL_DAY_MESSAGE = "Silver load stopped: a valid Bronze row has no readable snapshot_date"


def _typed_columns() -> list[Column]:
    cols = []
    for name in MARKET_COLUMNS:
        c = nan_to_null(name) if name in DOUBLE_COLUMNS else F.col(name)
        cols.append(c.alias(name))
    cols += [
        safe_timestamp("last_updated").alias("last_updated"),
        safe_timestamp("extracted_at").alias("extracted_at"),
        safe_date("snapshot_date").alias("snapshot_date"),
    ]
    return cols


def bronze_typed(bronze: DataFrame) -> DataFrame:
    """Every Bronze row with Silver typing, a validity flag and its batch file."""
    return bronze.select(
        *_typed_columns(),
        validity_flag().alias("valid"),
        F.col("source_file"),
    )


def staged_rows(bronze: DataFrame, *extra: str) -> DataFrame:
    """Valid Bronze rows with Silver typing (the filter runs before typing,
    so it reaches the Parquet scan)."""
    return bronze.where(is_valid_row()).select(*_typed_columns(), *extra)


# Newest extraction first; rows of one key with equal extraction times are
# ordered by the remaining columns in schema order, descending with NULLs
# last, so the choice among them is the same on every run.
TIE_ORDER = ("extracted_at",) + tuple(c for c in SILVER_COLUMNS if c not in KEY and c != "extracted_at")


def latest_first() -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in TIE_ORDER]


def staged_days(bronze: DataFrame) -> DataFrame:
    """Distinct snapshot days of valid Bronze rows (a narrow scan)."""
    return bronze.where(is_valid_row()).select(safe_date("snapshot_date").alias("snapshot_date")).distinct()


def latest_per_key(staged: DataFrame) -> DataFrame:
    """One staged row per (coin_id, snapshot_date): the newest extraction."""
    return first_per_group(staged, KEY, latest_first())


def _guarded_day() -> Column:
    """The day of a valid row, or a job failure when it has none.

    Validity is asked again here: when the day is a join key, Spark may check it for
    NULL beside the filter that drops invalid rows, and those may have no day.
    """
    return F.when(validity_flag(), not_null_guard("snapshot_date", NULL_DAY_MESSAGE))


def guard_keys(silver_rows: DataFrame) -> DataFrame:
    """Fail the job that writes or reads these rows if a key is NULL."""
    return silver_rows.withColumn("snapshot_date", _guarded_day()).select(*SILVER_COLUMNS)


def rebuild_silver(bronze: DataFrame) -> DataFrame:
    """Silver from scratch out of all Bronze history (one row per key)."""
    return guard_keys(latest_per_key(staged_rows(bronze)))


def new_silver_rows(bronze: DataFrame, silver: DataFrame, all_history: bool = False) -> DataFrame:
    """Rows an incremental load appends: latest valid row of each key that
    Silver does not hold yet. First load wins over later snapshots.

    Bronze is scanned for its days first, so that only those of Silver are
    read; with ``all_history`` it covers most days anyway and is scanned once.
    """
    days = None if all_history else staged_days(bronze)
    return guard_keys(new_keys_only(latest_per_key(staged_rows(bronze)), silver, days=days))


def first_arrived_rows(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Rows appended when each page is loaded before the next arrives: for each
    key that Silver lacks, the valid row of its earliest page (by run clock,
    then page id)."""
    order = [F.col("extracted_at").asc_nulls_last(), F.col("payload_id").asc(), *latest_first()]
    first = first_per_group(staged_rows(bronze, "payload_id"), KEY, order)
    return guard_keys(new_keys_only(first, silver, days=staged_days(bronze)))


def backfill_rows(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """What one Silver load per UTC landing day, in landing order, appends.

    A key first becomes loadable on the earliest landing day D0 by whose end
    one of its valid rows had landed; that day's load stores the newest valid
    row landed by then, i.e. the newest among the rows landed on D0 itself,
    and later days never touch the key again. So the whole replay is one top-1
    per key ordered by landing day, then extraction time. ``landing_day`` is
    kept so the rows can be appended one landing day at a time.
    """
    staged = staged_rows(bronze, "landed_at").withColumn("landing_day", F.to_date("landed_at"))
    order = [F.col("landing_day").asc()] + latest_first()
    first_loaded = first_per_group(staged, KEY, order)
    fresh = new_keys_only(first_loaded, silver)
    return fresh.withColumn("snapshot_date", _guarded_day()).select(*SILVER_COLUMNS, "landing_day")


def rejected_rows(bronze: DataFrame) -> DataFrame:
    """Bronze rows the validity rule discards, with the first failing reason."""
    price = nan_to_null("current_price")
    reason = (
        F.when(F.col("coin_id").isNull(), F.lit("null_coin_id"))
        .when(price.isNull(), F.lit("null_price"))
        .when(price <= 0, F.lit("non_positive_price"))
    )
    return (
        bronze.where(~validity_flag())
        .select("coin_id", "snapshot_date", "extracted_at", "source_file", "current_price")
        .withColumn("reason", reason)
    )


def load_blockers(bronze: DataFrame) -> DataFrame:
    """Valid Bronze rows whose snapshot day cannot be read; any such row would
    stop a Silver load."""
    return bronze.where(is_valid_row() & safe_date("snapshot_date").isNull()).select(
        "coin_id", "snapshot_date", "extracted_at", "source_file"
    )


def rebuild_diff(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Keys held by both tables whose rows differ in any column.

    Each side is folded into one struct of its non-key columns and the two
    structs are compared null-safely, so NULL matches NULL and NaN matches
    NaN, field by field.
    """
    values = [c for c in SILVER_COLUMNS if c not in KEY]
    s = stored.select(*KEY, F.struct(*values).alias("s"))
    r = rebuilt.select(*KEY, F.struct(*values).alias("r"))
    return (
        s.join(r, list(KEY), "inner")
        .where(~F.col("s").eqNullSafe(F.col("r")))
        .select(
            "coin_id",
            "snapshot_date",
            F.col("s.extracted_at").alias("stored_extracted_at"),
            F.col("r.extracted_at").alias("rebuilt_extracted_at"),
            F.col("s.current_price").alias("stored_price"),
            F.col("r.current_price").alias("rebuilt_price"),
        )
    )


def key_history(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Every Bronze row with what the Silver rules make of it.

    ``verdict`` is the first that applies: 'null_coin_id', 'null_price',
    'non_positive_price' (the validity rule), 'unreadable_day' (valid but its
    day cannot be read), 'newest' (the row a rebuild keeps for its key; exact
    repeats of it too) or 'superseded'. ``stored_in_silver`` tells whether
    ``silver`` already holds the key, in which case a load keeps the stored
    row. The kept row is found by joining back to the top-1 per key, not by
    ranking whole key groups, so a key with very many snapshots never sits in
    one window task.
    """
    typed = bronze.select(*_typed_columns(), validity_flag().alias("valid"), "source_file")
    chosen = latest_per_key(staged_rows(bronze)).select(*KEY, F.struct(*SILVER_COLUMNS).alias("_kept"))
    stored = silver.select(*KEY).distinct().withColumn("stored_in_silver", F.lit(True))
    price = F.col("current_price")
    verdict = (
        F.when(F.col("coin_id").isNull(), F.lit("null_coin_id"))
        .when(price.isNull(), F.lit("null_price"))
        .when(price <= 0, F.lit("non_positive_price"))
        .when(F.col("snapshot_date").isNull(), F.lit("unreadable_day"))
        .when(F.struct(*SILVER_COLUMNS).eqNullSafe(F.col("_kept")), F.lit("newest"))
        .otherwise(F.lit("superseded"))
    )
    return (
        typed.join(chosen, list(KEY), "left")
        .join(stored, list(KEY), "left")
        .select(
            "coin_id",
            "snapshot_date",
            "source_file",
            "extracted_at",
            "current_price",
            verdict.alias("verdict"),
            F.coalesce("stored_in_silver", F.lit(False)).alias("stored_in_silver"),
        )
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the Silver rules, over a view ``bronze_markets``.
# Tests compare the DataFrame jobs above with these statements.

# Bronze rows typed as Silver: NaN doubles to NULL, ISO-8601 date-times to UTC
# timestamps, real 'YYYY-MM-DD' days to dates, plus the validity flag.
BRONZE_TYPED_SQL = r"""
SELECT
  coin_id, symbol, name,
  CASE WHEN isnan(current_price) THEN NULL ELSE current_price END AS current_price,
  market_cap, market_cap_rank, total_volume,
  CASE WHEN isnan(high_24h) THEN NULL ELSE high_24h END AS high_24h,
  CASE WHEN isnan(low_24h) THEN NULL ELSE low_24h END AS low_24h,
  CASE WHEN isnan(price_change_pct_24h) THEN NULL ELSE price_change_pct_24h END AS price_change_pct_24h,
  CASE WHEN isnan(price_change_pct_7d) THEN NULL ELSE price_change_pct_7d END AS price_change_pct_7d,
  CASE WHEN isnan(price_change_pct_30d) THEN NULL ELSE price_change_pct_30d END AS price_change_pct_30d,
  CASE WHEN isnan(circulating_supply) THEN NULL ELSE circulating_supply END AS circulating_supply,
  CASE WHEN isnan(total_supply) THEN NULL ELSE total_supply END AS total_supply,
  CASE WHEN isnan(max_supply) THEN NULL ELSE max_supply END AS max_supply,
  CASE WHEN isnan(ath) THEN NULL ELSE ath END AS ath,
  CASE WHEN isnan(ath_change_percentage) THEN NULL ELSE ath_change_percentage END AS ath_change_percentage,
  CASE WHEN isnan(atl) THEN NULL ELSE atl END AS atl,
  CASE WHEN isnan(atl_change_percentage) THEN NULL ELSE atl_change_percentage END AS atl_change_percentage,
  CASE WHEN regexp_full_match(last_updated,
         '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}(:?\d{2})?)?')
       THEN TRY_CAST(last_updated AS TIMESTAMPTZ) END AS last_updated,
  CASE WHEN regexp_full_match(extracted_at,
         '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}(:?\d{2})?)?')
       THEN TRY_CAST(extracted_at AS TIMESTAMPTZ) END AS extracted_at,
  CASE WHEN regexp_full_match(snapshot_date, '\d{4}-\d{2}-\d{2}')
       THEN CAST(TRY_STRPTIME(snapshot_date, '%Y-%m-%d') AS DATE) END AS snapshot_date,
  coalesce(coin_id IS NOT NULL AND current_price > 0 AND NOT isnan(current_price), false) AS valid,
  source_file
FROM bronze_markets
"""

# Silver rebuilt from all Bronze: the newest valid row of each key.
SILVER_FULL_REBUILD_SQL = f"""
WITH typed AS ({BRONZE_TYPED_SQL}),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY coin_id, snapshot_date ORDER BY extracted_at DESC NULLS LAST,
      symbol DESC NULLS LAST, name DESC NULLS LAST, current_price DESC NULLS LAST,
      market_cap DESC NULLS LAST, market_cap_rank DESC NULLS LAST, total_volume DESC NULLS LAST,
      high_24h DESC NULLS LAST, low_24h DESC NULLS LAST, price_change_pct_24h DESC NULLS LAST,
      price_change_pct_7d DESC NULLS LAST, price_change_pct_30d DESC NULLS LAST,
      circulating_supply DESC NULLS LAST, total_supply DESC NULLS LAST,
      max_supply DESC NULLS LAST, ath DESC NULLS LAST, ath_change_percentage DESC NULLS LAST,
      atl DESC NULLS LAST, atl_change_percentage DESC NULLS LAST,
      last_updated DESC NULLS LAST) AS rn
  FROM typed WHERE valid
)
SELECT coin_id, symbol, name, current_price, market_cap, market_cap_rank, total_volume,
  high_24h, low_24h, price_change_pct_24h, price_change_pct_7d, price_change_pct_30d,
  circulating_supply, total_supply, max_supply, ath, ath_change_percentage, atl,
  atl_change_percentage, last_updated, extracted_at, snapshot_date
FROM ranked WHERE rn = 1
"""

# Rows an incremental load appends to ``silver_markets``.
SILVER_INCREMENTAL_LOAD_SQL = f"""
SELECT r.* FROM ({SILVER_FULL_REBUILD_SQL}) r
WHERE NOT EXISTS (
  SELECT 1 FROM silver_markets s
  WHERE s.coin_id = r.coin_id AND s.snapshot_date = r.snapshot_date)
"""

# Valid rows whose snapshot day cannot be read.
SILVER_LOAD_BLOCKERS_SQL = r"""
SELECT coin_id, snapshot_date, extracted_at, source_file
FROM bronze_markets
WHERE coin_id IS NOT NULL AND current_price > 0 AND NOT isnan(current_price)
  AND NOT coalesce(regexp_full_match(snapshot_date, '\d{4}-\d{2}-\d{2}')
                   AND TRY_STRPTIME(snapshot_date, '%Y-%m-%d') IS NOT NULL, false)
"""

# Invalid Bronze rows with the first failing reason.
BRONZE_REJECTED_ROWS_SQL = """
SELECT coin_id, snapshot_date, extracted_at, source_file, current_price,
  CASE WHEN coin_id IS NULL THEN 'null_coin_id'
       WHEN current_price IS NULL OR isnan(current_price) THEN 'null_price'
       ELSE 'non_positive_price' END AS reason
FROM bronze_markets
WHERE NOT coalesce(coin_id IS NOT NULL AND current_price > 0 AND NOT isnan(current_price), false)
"""

# Every Bronze row with its verdict under the Silver rules.
SILVER_KEY_HISTORY_SQL = f"""
WITH typed AS ({BRONZE_TYPED_SQL}),
kept AS ({SILVER_FULL_REBUILD_SQL}),
stored AS (SELECT DISTINCT coin_id, snapshot_date FROM silver_markets)
SELECT t.coin_id, t.snapshot_date, t.source_file, t.extracted_at, t.current_price,
  CASE WHEN t.coin_id IS NULL THEN 'null_coin_id'
       WHEN t.current_price IS NULL THEN 'null_price'
       WHEN t.current_price <= 0 THEN 'non_positive_price'
       WHEN t.snapshot_date IS NULL THEN 'unreadable_day'
       WHEN row(t.symbol, t.name, t.current_price, t.market_cap, t.market_cap_rank,
                t.total_volume, t.high_24h, t.low_24h, t.price_change_pct_24h,
                t.price_change_pct_7d, t.price_change_pct_30d, t.circulating_supply,
                t.total_supply, t.max_supply, t.ath, t.ath_change_percentage, t.atl,
                t.atl_change_percentage, t.last_updated, t.extracted_at)
            IS NOT DISTINCT FROM
            row(k.symbol, k.name, k.current_price, k.market_cap, k.market_cap_rank,
                k.total_volume, k.high_24h, k.low_24h, k.price_change_pct_24h,
                k.price_change_pct_7d, k.price_change_pct_30d, k.circulating_supply,
                k.total_supply, k.max_supply, k.ath, k.ath_change_percentage, k.atl,
                k.atl_change_percentage, k.last_updated, k.extracted_at)
         THEN 'newest'
       ELSE 'superseded' END AS verdict,
  s.coin_id IS NOT NULL AS stored_in_silver
FROM typed t
LEFT JOIN kept k ON k.coin_id = t.coin_id AND k.snapshot_date = t.snapshot_date
LEFT JOIN stored s ON s.coin_id = t.coin_id AND s.snapshot_date = t.snapshot_date
"""
