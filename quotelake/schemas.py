"""Table schemas, business key and the payload field map.

Every read passes one of these schemas explicitly, so no job depends on
schema inference and column order is always the table order.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Business key of Silver and of every coin-day table.
KEY = ("coin_id", "snapshot_date")

# The 19 market columns shared by every layer, in table order.
LONG_COLUMNS = ("market_cap", "market_cap_rank", "total_volume")
DOUBLE_COLUMNS = (
    "current_price",
    "high_24h",
    "low_24h",
    "price_change_pct_24h",
    "price_change_pct_7d",
    "price_change_pct_30d",
    "circulating_supply",
    "total_supply",
    "max_supply",
    "ath",
    "ath_change_percentage",
    "atl",
    "atl_change_percentage",
)

MARKET_COLUMNS = (
    "coin_id",
    "symbol",
    "name",
    "current_price",
    "market_cap",
    "market_cap_rank",
    "total_volume",
    "high_24h",
    "low_24h",
    "price_change_pct_24h",
    "price_change_pct_7d",
    "price_change_pct_30d",
    "circulating_supply",
    "total_supply",
    "max_supply",
    "ath",
    "ath_change_percentage",
    "atl",
    "atl_change_percentage",
)
TIME_COLUMNS = ("last_updated", "extracted_at", "snapshot_date")
SNAPSHOT_COLUMNS = MARKET_COLUMNS + TIME_COLUMNS


def _market_fields() -> list[T.StructField]:
    fields = []
    for name in MARKET_COLUMNS:
        if name in LONG_COLUMNS:
            dtype: T.DataType = T.LongType()
        elif name in DOUBLE_COLUMNS:
            dtype = T.DoubleType()
        else:
            dtype = T.StringType()
        fields.append(T.StructField(name, dtype, True))
    return fields


# Bronze as the extractor writes it: everything raw, times as ISO text,
# then the lake partition day, the batch file and its landing time.
BRONZE = T.StructType(
    _market_fields()
    + [
        T.StructField("last_updated", T.StringType(), True),
        T.StructField("extracted_at", T.StringType(), True),
        T.StructField("snapshot_date", T.StringType(), True),
        T.StructField("dt", T.StringType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
    ]
)
BRONZE_COLUMNS = tuple(BRONZE.names)

# Silver: one row per coin and day, times typed.
SILVER = T.StructType(
    _market_fields()
    + [
        T.StructField("last_updated", T.TimestampType(), True),
        T.StructField("extracted_at", T.TimestampType(), True),
        T.StructField("snapshot_date", T.DateType(), True),
    ]
)
SILVER_COLUMNS = tuple(SILVER.names)

# Bronze rows in the lake: the Bronze columns plus the landed page or the uploaded
# file each row came from (NULL for rows that came another way).
LAKE_BRONZE = T.StructType(
    list(BRONZE.fields) + [T.StructField("payload_id", T.LongType(), True), T.StructField("upload_id", T.LongType(), True)]
)

# Normalised payload rows: the 22 Bronze snapshot columns, plus lineage.
INGESTED = T.StructType(
    _market_fields()
    + [
        T.StructField("last_updated", T.StringType(), True),
        T.StructField("extracted_at", T.StringType(), True),
        T.StructField("snapshot_date", T.StringType(), True),
        T.StructField("payload_id", T.LongType(), True),
        T.StructField("batch_file", T.StringType(), True),
    ]
)
INGESTED_COLUMNS = tuple(INGESTED.names)

PAYLOADS = T.StructType(
    [
        T.StructField("payload_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("run_clock", T.StringType(), True),
        T.StructField("page", T.IntegerType(), True),
        T.StructField("per_page", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

# Quarantined pages: the page, why it was rejected, and its body.
REJECTED_PAGES = T.StructType(
    [
        T.StructField("payload_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("run_clock", T.StringType(), True),
        T.StructField("page", T.IntegerType(), True),
        T.StructField("per_page", T.IntegerType(), True),
        T.StructField("reason", T.StringType(), True),
        T.StructField("missing_fields", T.ArrayType(T.StringType()), True),
        T.StructField("body", T.StringType(), True),
    ]
)

# Quarantined Bronze rows: where they came from and why they were dropped.
REJECTED_ROWS = T.StructType(
    [
        T.StructField("coin_id", T.StringType(), True),
        T.StructField("snapshot_date", T.StringType(), True),
        T.StructField("extracted_at", T.StringType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("current_price", T.DoubleType(), True),
        T.StructField("reason", T.StringType(), True),
    ]
)

LANDING_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
        T.StructField("byte_size", T.LongType(), True),
    ]
)

QUALITY_REPORT = T.StructType(
    [
        T.StructField("snapshot_date", T.DateType(), True),
        T.StructField("rows_loaded", T.LongType(), True),
        T.StructField("null_price_count", T.LongType(), True),
        T.StructField("duplicates_detected", T.LongType(), True),
        T.StructField("min_price", T.DoubleType(), True),
        T.StructField("max_price", T.DoubleType(), True),
    ]
)

MARKET_OVERVIEW = T.StructType(
    [
        T.StructField("snapshot_date", T.DateType(), True),
        T.StructField("total_market_cap", T.LongType(), True),
        T.StructField("total_volume_24h", T.LongType(), True),
        T.StructField("num_coins", T.LongType(), True),
        T.StructField("btc_dominance_pct", T.DoubleType(), True),
        T.StructField("eth_dominance_pct", T.DoubleType(), True),
        T.StructField("avg_price_change_24h", T.DoubleType(), True),
        T.StructField("top_gainer_symbol", T.StringType(), True),
        T.StructField("top_gainer_pct_24h", T.DoubleType(), True),
        T.StructField("top_loser_symbol", T.StringType(), True),
        T.StructField("top_loser_pct_24h", T.DoubleType(), True),
    ]
)

COIN_PERFORMANCE = T.StructType(
    [
        T.StructField("snapshot_date", T.DateType(), True),
        T.StructField("coin_id", T.StringType(), True),
        T.StructField("symbol", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("market_cap_rank", T.LongType(), True),
        T.StructField("current_price", T.DoubleType(), True),
        T.StructField("market_cap", T.LongType(), True),
        T.StructField("total_volume", T.LongType(), True),
        T.StructField("price_change_pct_24h", T.DoubleType(), True),
        T.StructField("price_change_pct_7d", T.DoubleType(), True),
        T.StructField("price_change_pct_30d", T.DoubleType(), True),
        T.StructField("intraday_range_pct", T.DoubleType(), True),
        T.StructField("ath_change_percentage", T.DoubleType(), True),
        T.StructField("volume_to_mcap_ratio", T.DoubleType(), True),
    ]
)

# Payload fields kept by normalisation, as (API field, table column), in
# table order. Every other field, flat or nested, is dropped.
FIELD_MAP = (
    ("id", "coin_id"),
    ("symbol", "symbol"),
    ("name", "name"),
    ("current_price", "current_price"),
    ("market_cap", "market_cap"),
    ("market_cap_rank", "market_cap_rank"),
    ("total_volume", "total_volume"),
    ("high_24h", "high_24h"),
    ("low_24h", "low_24h"),
    ("price_change_percentage_24h_in_currency", "price_change_pct_24h"),
    ("price_change_percentage_7d_in_currency", "price_change_pct_7d"),
    ("price_change_percentage_30d_in_currency", "price_change_pct_30d"),
    ("circulating_supply", "circulating_supply"),
    ("total_supply", "total_supply"),
    ("max_supply", "max_supply"),
    ("ath", "ath"),
    ("ath_change_percentage", "ath_change_percentage"),
    ("atl", "atl"),
    ("atl_change_percentage", "atl_change_percentage"),
    ("last_updated", "last_updated"),
)
API_FIELDS = tuple(api for api, _ in FIELD_MAP)

# Coins whose share of the day's total market cap the overview reports.
DOMINANCE_COINS = {"btc": "bitcoin", "eth": "ethereum"}

# Accepted uploads of batch files, one row each.
UPLOADS = (
    T.StructType().add("file_name", "string").add("dt", "string").add("landed_at", "timestamp").add("byte_size", "long")
)
# Every upload of a batch file seen, with the lake day in its name if that is accepted.
BATCH_UPLOADS = (
    T.StructType()
    .add("upload_id", "long")
    .add("file_name", "string")
    .add("uploaded_at", "timestamp")
    .add("accepted", "boolean")
    .add("dt", "string")
)
# What each load adds to the daily reports; ``counted`` is the load's id.
QUALITY_PARTS = (
    T.StructType()
    .add("counted", "string")
    .add("snapshot_date", "date")
    .add("rows_loaded", "long")
    .add("null_price_count", "long")
    .add("min_price", "double")
    .add("max_price", "double")
)
_MOVER = T.StructType().add("has", "boolean").add("pct", "double").add("symbol", "string")
OVERVIEW_PARTS = (
    T.StructType()
    .add("counted", "string")
    .add("snapshot_date", "date")
    .add("total_market_cap", "long")
    .add("total_volume_24h", "long")
    .add("num_coins", "long")
    .add("change_sum", "double")
    .add("changes", "long")
    .add("gainer", _MOVER)
    .add("loser", _MOVER)
    .add("btc_market_cap", "long")
    .add("eth_market_cap", "long")
)
# Rows whose price moved far enough from the coin's reference.
PRICE_ALERTS = (
    T.StructType()
    .add("coin_id", "string")
    .add("extracted_at", "timestamp")
    .add("current_price", "double")
    .add("reference_at", "timestamp")
    .add("reference_price", "double")
    .add("change_pct", "double")
)
# Coins that any load brought for a day.
SEEN_COINS = T.StructType().add("snapshot_date", "date").add("coin_id", "string")
# Gold: one row per coin and calendar week.
WEEKLY_PERFORMANCE = (
    T.StructType()
    .add("coin_id", "string")
    .add("week_start", "date")
    .add("days", "long")
    .add("open_price", "double")
    .add("close_price", "double")
    .add("high_price", "double")
    .add("low_price", "double")
    .add("price_change_pct", "double")
    .add("avg_market_cap", "double")
    .add("avg_total_volume", "double")
)
# Gold: prices of one coin and hour.
HOURLY_CANDLES = (
    T.StructType()
    .add("coin_id", "string")
    .add("hour_start", "timestamp")
    .add("snapshots", "long")
    .add("open_price", "double")
    .add("high_price", "double")
    .add("low_price", "double")
    .add("close_price", "double")
)
