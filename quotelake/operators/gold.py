"""Gold: business tables built from Silver.

The market overview is a single ``groupBy(snapshot_date)`` whose every
aggregate, the top gainer and top loser included, combines map-side, so Spark
shuffles at most one partial row per day per task however many coins a day
holds.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions import finite, safe_divide
from quotelake.operators.relational import limited_in_parts, top_k_per_group
from quotelake.schemas import COIN_PERFORMANCE, DOMINANCE_COINS, MARKET_OVERVIEW, OVERVIEW_PARTS, WEEKLY_PERFORMANCE


def overview_partials(silver: DataFrame, dominance: Mapping[str, str] = DOMINANCE_COINS) -> list:
    """Aggregates that make up the overview; each merges associatively, so the
    same list serves batch and streaming plans.

    Top gainer: greatest 24h change, NULL ranking below every number. Top
    loser: least change with NULL ranking first, so a day with any NULL change
    has a NULL loser. Both are a max/min over (has value, value, symbol), which
    among equal values keeps the greatest (gainer) or least (loser) symbol.
    """
    pct = F.col("price_change_pct_24h")
    mover = F.struct(pct.isNotNull().alias("has"), pct.alias("pct"), F.col("symbol").alias("symbol"))
    aggs = [
        F.sum("market_cap").alias("total_market_cap"),
        F.sum("total_volume").alias("total_volume_24h"),
        F.count(F.lit(1)).alias("num_coins"),
        F.avg("price_change_pct_24h").alias("avg_price_change_24h"),
        F.max(mover).alias("gainer"),
        F.min(mover).alias("loser"),
    ]
    for label, coin_id in dominance.items():
        aggs.append(
            F.sum(F.when(F.col("coin_id") == F.lit(coin_id), F.coalesce("market_cap", F.lit(0))).otherwise(0)).alias(
                f"{label}_market_cap"
            )
        )
    return aggs


def overview_parts(silver: DataFrame, load: str) -> DataFrame:
    """What the rows of each load add to the overview of each day.

    Sums and counts instead of means, so that parts of a day merge.
    """
    change = F.col("price_change_pct_24h")
    aggs = [*overview_partials(silver), F.sum(change).alias("change_sum"), F.count(change).alias("changes")]
    return silver.groupBy(F.col(load).alias("counted"), "snapshot_date").agg(*aggs).select(*OVERVIEW_PARTS.names)


def merged_overview(parts: DataFrame) -> DataFrame:
    """Parts of each day merged to the aggregates that :func:`finish_overview` takes."""
    sums = [c for c in OVERVIEW_PARTS.names if c not in ("counted", "snapshot_date", "gainer", "loser")]
    merged = parts.groupBy("snapshot_date").agg(
        *[F.sum(c).alias(c) for c in sums], F.max("gainer").alias("gainer"), F.min("loser").alias("loser")
    )
    return merged.withColumn("avg_price_change_24h", F.try_divide("change_sum", "changes"))


def finish_overview(partials: DataFrame, dominance: Mapping[str, str] = DOMINANCE_COINS) -> DataFrame:
    """Dominance ratios and mover columns from the aggregated partials."""
    dom = [
        (safe_divide(f"{label}_market_cap", "total_market_cap") * F.lit(100.0)).alias(f"{label}_dominance_pct")
        for label in dominance
    ]
    return partials.select(
        "snapshot_date",
        "total_market_cap",
        "total_volume_24h",
        "num_coins",
        *dom,
        "avg_price_change_24h",
        F.col("gainer.symbol").alias("top_gainer_symbol"),
        F.col("gainer.pct").alias("top_gainer_pct_24h"),
        F.col("loser.symbol").alias("top_loser_symbol"),
        F.col("loser.pct").alias("top_loser_pct_24h"),
    )


def market_overview(silver: DataFrame, dominance: Mapping[str, str] = DOMINANCE_COINS) -> DataFrame:
    """One row per snapshot day: totals, coin count, dominance of the chosen
    coins (share of the day's Silver total), mean 24h change, top mover each
    way."""
    partials = silver.groupBy("snapshot_date").agg(*overview_partials(silver, dominance))
    out = finish_overview(partials, dominance)
    if dict(dominance) == DOMINANCE_COINS:
        out = out.select(*MARKET_OVERVIEW.names)
    return out


def coin_performance(silver: DataFrame) -> DataFrame:
    """Per coin and day: Silver columns plus the intraday range (% of price)
    and the volume-to-cap ratio. A projection, with no shuffle."""
    return silver.select(
        "snapshot_date",
        "coin_id",
        "symbol",
        "name",
        "market_cap_rank",
        "current_price",
        "market_cap",
        "total_volume",
        "price_change_pct_24h",
        "price_change_pct_7d",
        "price_change_pct_30d",
        finite(safe_divide(F.col("high_24h") - F.col("low_24h"), "current_price") * F.lit(100.0)).alias(
            "intraday_range_pct"
        ),
        "ath_change_percentage",
        safe_divide("total_volume", "market_cap").alias("volume_to_mcap_ratio"),
    ).select(*COIN_PERFORMANCE.names)


def weekly_performance(silver: DataFrame) -> DataFrame:
    """Per coin and calendar week (from Monday): first, last, highest and lowest
    price, change over the week in percent, and mean cap and volume."""
    week = F.date_trunc("week", "snapshot_date").cast("date").alias("week_start")
    change = (safe_divide("close_price", "open_price") - F.lit(1.0)) * F.lit(100.0)
    return (
        silver.groupBy("coin_id", week)
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.min_by("current_price", "snapshot_date").alias("open_price"),
            F.max_by("current_price", "snapshot_date").alias("close_price"),
            F.max("current_price").alias("high_price"),
            F.min("current_price").alias("low_price"),
            F.avg("market_cap").alias("avg_market_cap"),
            F.avg("total_volume").alias("avg_total_volume"),
        )
        .withColumn("price_change_pct", finite(change))
        .select(*WEEKLY_PERFORMANCE.names)
    )


def top_k_movers(silver: DataFrame, k: int = 5) -> DataFrame:
    """Per day, the k largest 24h rises ('gainer') and falls ('loser')."""
    rows = silver.where(F.col("price_change_pct_24h").isNotNull()).select(
        "snapshot_date", "coin_id", "symbol", "price_change_pct_24h"
    )
    pct = F.col("price_change_pct_24h")
    gainers = top_k_per_group(rows, ["snapshot_date"], [pct.desc(), F.col("coin_id").asc()], k).withColumn(
        "direction", F.lit("gainer")
    )
    losers = top_k_per_group(rows, ["snapshot_date"], [pct.asc(), F.col("coin_id").asc()], k).withColumn(
        "direction", F.lit("loser")
    )
    cols = ["snapshot_date", "direction", F.col("position").cast("int").alias("position"), "coin_id", "symbol",
            "price_change_pct_24h"]
    return gainers.select(*cols).unionByName(losers.select(*cols))


def top_n_market_cap(bronze: DataFrame, n: int = 250, page: int = 1) -> DataFrame:
    """Per extraction run (distinct extracted_at text), the given page of the
    market-cap ranking, as the source API pages its listing.

    Rows equal in every column but landing time count once. Ranking with
    ``dense_rank`` over market cap and then every other column gives equal
    rows one position and distinct rows consecutive ones, so positions are
    those of the deduplicated run without deduplicating all of Bronze. Up to
    1,000 positions Spark limits each run in every task before the shuffle;
    beyond that, runs are first cut down in parts (see ``limited_in_parts``).
    """
    if page < 1:
        raise ValueError("page must be at least 1")
    leading = ("extracted_at", "market_cap", "coin_id", "symbol")
    rest = [c for c in bronze.columns if c not in leading and c != "landed_at"]
    order = [
        F.col("market_cap").desc_nulls_last(),
        F.col("coin_id").asc_nulls_last(),
        F.col("symbol").asc_nulls_last(),
    ] + [F.col(c).asc_nulls_last() for c in rest]
    w = Window.partitionBy("extracted_at").orderBy(*order)
    distinct_by = [*leading, *rest]
    bronze = limited_in_parts(bronze, ["extracted_at"], order, page * n, F.dense_rank(), distinct_by)
    ranked = bronze.withColumn("position", F.dense_rank().over(w)).where(
        (F.col("position") > (page - 1) * n) & (F.col("position") <= page * n)
    )
    return ranked.select(
        "extracted_at", F.col("position").cast("int").alias("position"), "coin_id", "symbol", "market_cap"
    ).dropDuplicates()


def price_change_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per day: count of non-NULL 24h changes and their approximate 10th, 50th
    and 90th percentiles (rank error at most 1/accuracy of the count). Uses a
    mergeable quantile sketch, so no day's values are gathered in one place."""
    pct = F.col("price_change_pct_24h")
    q = F.percentile_approx(pct, [0.1, 0.5, 0.9], accuracy)
    return (
        silver.groupBy("snapshot_date")
        .agg(F.count(pct).alias("n"), q.alias("q"))
        .select("snapshot_date", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))
    )


def coin_daily_history(silver: DataFrame) -> DataFrame:
    """Each coin's Silver rows with the previous snapshot's day and the change
    in price (%) and rank since then (positive: climbed). A window per coin:
    a coin has one row per day, so no group outgrows a task."""
    w = Window.partitionBy("coin_id").orderBy("snapshot_date")
    prev_price = F.lag("current_price").over(w)
    prev_rank = F.lag("market_cap_rank").over(w)
    return silver.select(
        "coin_id",
        "snapshot_date",
        "current_price",
        F.lag("snapshot_date").over(w).alias("prev_snapshot_date"),
        ((F.try_divide("current_price", prev_price) - F.lit(1.0)) * F.lit(100.0)).alias("price_change_vs_prev_pct"),
        "market_cap_rank",
        (prev_rank - F.col("market_cap_rank")).alias("rank_change"),
    )


def rank_movers(silver: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the k coins that climbed most in rank since the calendar day
    before."""
    history = coin_daily_history(silver).where(
        (F.col("prev_snapshot_date") == F.date_sub("snapshot_date", 1)) & F.col("rank_change").isNotNull()
    )
    ranked = top_k_per_group(
        history, ["snapshot_date"], [F.col("rank_change").desc(), F.col("coin_id").asc()], k
    )
    return ranked.select("snapshot_date", F.col("position").cast("int").alias("position"), "coin_id", "rank_change")


def symbol_collisions(silver: DataFrame) -> DataFrame:
    """Tickers that several coins share on one day, with the sorted coin ids.

    Distinct (day, symbol, coin) triples are counted first; only colliding
    tickers gather their ids, and an id list is bounded by the coins of a day.
    """
    triples = silver.where(F.col("symbol").isNotNull()).select("snapshot_date", "symbol", "coin_id").distinct()
    return (
        triples.groupBy("snapshot_date", "symbol")
        .agg(F.count("coin_id").alias("coins"), F.sort_array(F.collect_list("coin_id")).alias("coin_ids"))
        .where(F.col("coins") >= 2)
    )


def coin_presence(silver: DataFrame) -> DataFrame:
    """Per coin: first and last Silver day, days present, and calendar days
    missing in between."""
    return (
        silver.groupBy("coin_id")
        .agg(
            F.min("snapshot_date").alias("first_day"),
            F.max("snapshot_date").alias("last_day"),
            F.count_distinct("snapshot_date").alias("days_present"),
        )
        .select(
            "coin_id",
            "first_day",
            "last_day",
            "days_present",
            (F.datediff("last_day", "first_day") + F.lit(1) - F.col("days_present")).cast("long").alias("days_missing"),
        )
    )


def market_breadth(silver: DataFrame) -> DataFrame:
    """Per day: coins whose 24h change is up, down, flat or unknown, and the
    market-cap-weighted mean 24h change (over coins with both values).
    One aggregation by day, combined map-side."""
    pct, cap = F.col("price_change_pct_24h"), F.col("market_cap")
    both = pct.isNotNull() & cap.isNotNull()
    return silver.groupBy("snapshot_date").agg(
        F.count_if(pct > 0).alias("advancers"),
        F.count_if(pct < 0).alias("decliners"),
        F.count_if(pct == 0).alias("unchanged"),
        F.count_if(pct.isNull()).alias("no_change_data"),
        safe_divide(
            F.sum(F.when(both, pct * cap.cast("double"))), F.sum(F.when(both, cap.cast("double")))
        ).alias("cap_weighted_change_24h"),
    )


def dominance_trend(overview: DataFrame) -> DataFrame:
    """Bitcoin and ethereum dominance per day with the change, in percentage
    points, since the previous day in the overview. The window runs over the
    overview, one row per day, which stays small whatever the data volume."""
    w = Window.orderBy("snapshot_date")
    days = overview.where(F.col("snapshot_date").isNotNull())
    return days.select(
        "snapshot_date",
        "btc_dominance_pct",
        "eth_dominance_pct",
        F.lag("snapshot_date").over(w).alias("prev_date"),
        (F.col("btc_dominance_pct") - F.lag("btc_dominance_pct").over(w)).alias("btc_change_pts"),
        (F.col("eth_dominance_pct") - F.lag("eth_dominance_pct").over(w)).alias("eth_change_pts"),
    )


def coin_volatility(silver: DataFrame, snapshots: int = 7) -> DataFrame:
    """Per coin and day: sample standard deviation and mean of the 24h change
    over the coin's last ``snapshots`` Silver rows (this one included), and
    how many of them had a value. A bounded window per coin: a coin has one
    row per day, so no window outgrows a task."""
    w = Window.partitionBy("coin_id").orderBy("snapshot_date").rowsBetween(-(snapshots - 1), 0)
    pct = F.col("price_change_pct_24h")
    return silver.select(
        "coin_id",
        "snapshot_date",
        "price_change_pct_24h",
        F.count(pct).over(w).alias("window_values"),
        F.avg(pct).over(w).alias("mean_change_24h"),
        F.stddev_samp(pct).over(w).alias("volatility_24h"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over a view ``silver_markets``; tests compare the
# DataFrame jobs above with it. Ties among movers are broken as the jobs do:
# the gainer takes the greatest symbol, the loser the least (NULL first).

# The overview over any Silver relation; ``{silver}`` names it.
MARKET_OVERVIEW_TEMPLATE = """
SELECT snapshot_date,
  sum(market_cap)::BIGINT AS total_market_cap,
  sum(total_volume)::BIGINT AS total_volume_24h,
  count(*)::BIGINT AS num_coins,
  100 * coalesce(sum(market_cap) FILTER (coin_id = 'bitcoin'), 0)::DOUBLE
    / nullif(sum(market_cap), 0)::DOUBLE AS btc_dominance_pct,
  100 * coalesce(sum(market_cap) FILTER (coin_id = 'ethereum'), 0)::DOUBLE
    / nullif(sum(market_cap), 0)::DOUBLE AS eth_dominance_pct,
  avg(price_change_pct_24h) AS avg_price_change_24h,
  list(symbol ORDER BY price_change_pct_24h DESC NULLS LAST, symbol DESC NULLS LAST)[1] AS top_gainer_symbol,
  max(price_change_pct_24h) AS top_gainer_pct_24h,
  list(symbol ORDER BY price_change_pct_24h NULLS FIRST, symbol NULLS FIRST)[1] AS top_loser_symbol,
  CASE WHEN count(price_change_pct_24h) = count(*) THEN min(price_change_pct_24h) END AS top_loser_pct_24h
FROM {silver}
GROUP BY snapshot_date
"""

# Weekly prices, cap and volume of each coin.
WEEKLY_PERFORMANCE_SQL = """
SELECT coin_id, date_trunc('week', snapshot_date)::DATE AS week_start, count(*)::BIGINT AS days,
  arg_min(current_price, snapshot_date) AS open_price, arg_max(current_price, snapshot_date) AS close_price,
  max(current_price) AS high_price, min(current_price) AS low_price,
  (arg_max(current_price, snapshot_date) / arg_min(current_price, snapshot_date) - 1) * 100 AS price_change_pct,
  avg(market_cap) AS avg_market_cap, avg(total_volume) AS avg_total_volume
FROM silver_markets
GROUP BY ALL
"""

MARKET_OVERVIEW_SQL = MARKET_OVERVIEW_TEMPLATE.format(silver="silver_markets")

COIN_PERFORMANCE_SQL = """
WITH p AS (
  SELECT *,
    (high_24h - low_24h) / NULLIF(current_price, 0) * 100 AS r,
    CAST(total_volume AS DOUBLE) / NULLIF(market_cap, 0) AS v
  FROM silver_markets
)
SELECT snapshot_date, coin_id, symbol, name, market_cap_rank, current_price, market_cap,
  total_volume, price_change_pct_24h, price_change_pct_7d, price_change_pct_30d,
  CASE WHEN isinf(r) OR isnan(r) THEN NULL ELSE r END AS intraday_range_pct,
  ath_change_percentage,
  CASE WHEN isinf(v) OR isnan(v) THEN NULL ELSE v END AS volume_to_mcap_ratio
FROM p
"""

TOP_K_MOVERS_SQL = """
WITH r AS (
  SELECT snapshot_date, coin_id, symbol, price_change_pct_24h,
    row_number() OVER (PARTITION BY snapshot_date ORDER BY price_change_pct_24h DESC, coin_id) AS g,
    row_number() OVER (PARTITION BY snapshot_date ORDER BY price_change_pct_24h ASC, coin_id) AS l
  FROM silver_markets WHERE price_change_pct_24h IS NOT NULL
)
SELECT snapshot_date, 'gainer' AS direction, CAST(g AS INTEGER) AS position, coin_id, symbol,
  price_change_pct_24h FROM r WHERE g <= 5
UNION ALL
SELECT snapshot_date, 'loser', CAST(l AS INTEGER), coin_id, symbol, price_change_pct_24h
FROM r WHERE l <= 5
"""

COIN_DAILY_HISTORY_SQL = """
SELECT coin_id, snapshot_date, current_price,
  lag(snapshot_date) OVER w AS prev_snapshot_date,
  (current_price / lag(current_price) OVER w - 1) * 100 AS price_change_vs_prev_pct,
  market_cap_rank,
  lag(market_cap_rank) OVER w - market_cap_rank AS rank_change
FROM silver_markets
WINDOW w AS (PARTITION BY coin_id ORDER BY snapshot_date)
"""

RANK_MOVERS_SQL = f"""
WITH h AS ({COIN_DAILY_HISTORY_SQL}),
r AS (
  SELECT snapshot_date, coin_id, rank_change,
    row_number() OVER (PARTITION BY snapshot_date ORDER BY rank_change DESC, coin_id) AS position
  FROM h
  WHERE prev_snapshot_date = snapshot_date - INTERVAL 1 DAY AND rank_change IS NOT NULL
)
SELECT snapshot_date, CAST(position AS INTEGER) AS position, coin_id, rank_change
FROM r WHERE position <= 10
"""

SYMBOL_COLLISIONS_SQL = """
SELECT snapshot_date, symbol, CAST(COUNT(DISTINCT coin_id) AS BIGINT) AS coins,
  list_sort(list_distinct(list(coin_id))) AS coin_ids
FROM silver_markets WHERE symbol IS NOT NULL
GROUP BY snapshot_date, symbol
HAVING COUNT(DISTINCT coin_id) >= 2
"""

COIN_PRESENCE_SQL = """
SELECT coin_id, min(snapshot_date) AS first_day, max(snapshot_date) AS last_day,
  CAST(COUNT(DISTINCT snapshot_date) AS BIGINT) AS days_present,
  CAST(date_diff('day', min(snapshot_date), max(snapshot_date)) + 1
       - COUNT(DISTINCT snapshot_date) AS BIGINT) AS days_missing
FROM silver_markets GROUP BY coin_id
"""

TOP_N_MARKET_CAP_SQL = """
WITH d AS (
  SELECT DISTINCT coin_id, symbol, name, current_price, market_cap, market_cap_rank,
    total_volume, high_24h, low_24h, price_change_pct_24h, price_change_pct_7d,
    price_change_pct_30d, circulating_supply, total_supply, max_supply, ath,
    ath_change_percentage, atl, atl_change_percentage, last_updated, extracted_at,
    snapshot_date, dt, source_file
  FROM bronze_markets
),
r AS (
  SELECT extracted_at, coin_id, symbol, market_cap,
    row_number() OVER (PARTITION BY extracted_at
      ORDER BY market_cap DESC NULLS LAST, coin_id ASC NULLS LAST, symbol ASC NULLS LAST) AS position
  FROM d
)
SELECT extracted_at, CAST(position AS INTEGER) AS position, coin_id, symbol, market_cap
FROM r WHERE position <= 250
"""

MARKET_BREADTH_SQL = """
SELECT snapshot_date,
  CAST(count_if(price_change_pct_24h > 0) AS BIGINT) AS advancers,
  CAST(count_if(price_change_pct_24h < 0) AS BIGINT) AS decliners,
  CAST(count_if(price_change_pct_24h = 0) AS BIGINT) AS unchanged,
  CAST(count_if(price_change_pct_24h IS NULL) AS BIGINT) AS no_change_data,
  sum(CASE WHEN price_change_pct_24h IS NOT NULL AND market_cap IS NOT NULL
           THEN price_change_pct_24h * market_cap END)
    / NULLIF(sum(CASE WHEN price_change_pct_24h IS NOT NULL AND market_cap IS NOT NULL
                      THEN CAST(market_cap AS DOUBLE) END), 0) AS cap_weighted_change_24h
FROM silver_markets GROUP BY snapshot_date
"""

DOMINANCE_TREND_SQL = f"""
WITH o AS ({MARKET_OVERVIEW_SQL})
SELECT snapshot_date, btc_dominance_pct, eth_dominance_pct,
  lag(snapshot_date) OVER w AS prev_date,
  btc_dominance_pct - lag(btc_dominance_pct) OVER w AS btc_change_pts,
  eth_dominance_pct - lag(eth_dominance_pct) OVER w AS eth_change_pts
FROM o WHERE snapshot_date IS NOT NULL
WINDOW w AS (ORDER BY snapshot_date)
"""

COIN_VOLATILITY_SQL = """
SELECT coin_id, snapshot_date, price_change_pct_24h,
  CAST(count(price_change_pct_24h) OVER w AS BIGINT) AS window_values,
  avg(price_change_pct_24h) OVER w AS mean_change_24h,
  stddev_samp(price_change_pct_24h) OVER w AS volatility_24h
FROM silver_markets
WINDOW w AS (PARTITION BY coin_id ORDER BY snapshot_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""
