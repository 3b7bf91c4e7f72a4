"""Analytics over time: candles, a chained index, risk and names of each coin.

A coin has one Silver row a day, so windows over one coin stay small. What is
ordered over all days at once has one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.operators.silver import BRONZE_TYPED_SQL, staged_rows
from quotelake.schemas import HOURLY_CANDLES


def hourly_candles(bronze: DataFrame) -> DataFrame:
    """Open, high, low and close price of each coin and UTC hour, from every run.

    Rows of a coin with one extraction time are one snapshot, priced by the upload that
    landed last. Both steps combine before the shuffle, so a coin quoted very often
    sends few rows.
    """
    rows = staged_rows(bronze, "landed_at").where("extracted_at IS NOT NULL")
    last = F.max(F.struct("landed_at", "current_price"))["current_price"]
    snapshots = rows.groupBy("coin_id", "extracted_at").agg(last.alias("price"))
    hour = F.date_trunc("hour", "extracted_at").alias("hour_start")
    return snapshots.groupBy("coin_id", hour).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.min_by("price", "extracted_at").alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", "extracted_at").alias("close_price"),
    ).select(*HOURLY_CANDLES.names)


def market_index(silver: DataFrame) -> DataFrame:
    """Index of all coins, weighted by capitalisation and chained from day to day.

    A day's return is that of the coins listed on the day before too, weighted by their
    capitalisation then, so coins that come or go do not move the index. It starts at 100.
    """
    by_day, by_coin = Window.orderBy("snapshot_date"), Window.partitionBy("coin_id").orderBy("snapshot_date")
    # One row per day, so it may be broadcast.
    days = silver.select("snapshot_date").distinct().withColumn("day_before", F.lag("snapshot_date").over(by_day))
    before = F.lag(F.struct("snapshot_date", "current_price", "market_cap")).over(by_coin)
    rows = silver.select("coin_id", "snapshot_date", "current_price", before.alias("before")).join(F.broadcast(days), "snapshot_date")
    cap = F.col("before.market_cap").cast("double")
    paired = (F.col("before.snapshot_date") == F.col("day_before")) & (cap > 0)
    change = (F.col("current_price") / F.col("before.current_price") - 1) * 100
    moves = rows.groupBy("snapshot_date").agg(
        F.count_if(paired).alias("coins"),
        F.try_divide(F.sum(F.when(paired, cap * change)), F.sum(F.when(paired, cap))).alias("return_pct"),
    )
    growth = F.product(1 + F.coalesce("return_pct", F.lit(0.0)) / 100).over(by_day)
    return moves.select("snapshot_date", "coins", "return_pct", (100 * growth).alias("index_value"))


def coin_risk_profile(silver: DataFrame, market: str = "bitcoin") -> DataFrame:
    """How each coin's daily return follows that of ``market``, and its deepest fall.

    A return needs a price on the calendar day before. The deepest fall is the lowest
    price relative to the highest one until then; its days are the earliest possible.
    """
    by_coin = Window.partitionBy("coin_id").orderBy("snapshot_date")
    before = F.lag(F.struct("snapshot_date", "current_price")).over(by_coin)
    known = F.datediff("snapshot_date", before["snapshot_date"]) == 1
    peak = F.max(F.struct("current_price", (-F.unix_date("snapshot_date")).alias("day"))).over(by_coin)
    rows = silver.select(
        "coin_id",
        "snapshot_date",
        F.when(known, F.col("current_price") / before["current_price"] - 1).alias("move"),
        ((F.col("current_price") / peak["current_price"] - 1) * 100).alias("fall"),
        F.date_from_unix_date(-peak["day"]).alias("peak_day"),
    )
    # One row per day, so it may be broadcast.
    leader = rows.where((F.col("coin_id") == market) & F.col("move").isNotNull()).select("snapshot_date", F.col("move").alias("lead"))
    paired = rows.join(F.broadcast(leader), "snapshot_date", "left").withColumn("lead", F.when(F.col("move").isNotNull(), F.col("lead")))
    both = F.col("lead").isNotNull()
    move = F.when(both, F.col("move"))
    deepest = F.min(F.struct("fall", "snapshot_date", "peak_day"))
    found = paired.groupBy("coin_id").agg(
        F.count("lead").alias("paired_days"),
        F.covar_pop(move, "lead").alias("together"),
        F.var_pop("lead").alias("lead_spread"),
        F.var_pop(move).alias("own_spread"),
        deepest.alias("deepest"),
    )
    enough = F.col("paired_days") >= 2
    return found.select(
        "coin_id",
        "paired_days",
        F.when(enough, F.try_divide("together", "lead_spread")).alias("btc_beta"),
        F.when(enough, F.try_divide("together", F.sqrt("lead_spread") * F.sqrt("own_spread"))).alias("btc_correlation"),
        F.col("deepest.fall").alias("max_drawdown_pct"),
        F.col("deepest.peak_day").alias("peak_day"),
        F.col("deepest.snapshot_date").alias("trough_day"),
    )


def coin_identity_history(silver: DataFrame) -> DataFrame:
    """Periods in which a coin had one ticker (in upper case) and one name (trimmed).

    A missing value stands for the latest earlier one, else for the earliest later one.
    A period ends the day before the next begins; the last one is open.
    """
    by_coin = Window.partitionBy("coin_id").orderBy("snapshot_date")
    so_far = by_coin.rowsBetween(Window.unboundedPreceding, 0)
    later = by_coin.rowsBetween(0, Window.unboundedFollowing)
    named = silver.select("coin_id", "snapshot_date", F.upper("symbol").alias("symbol"), F.trim("name").alias("name"))
    filled = named.select(
        "coin_id",
        "snapshot_date",
        *[F.coalesce(F.last(c, True).over(so_far), F.first(c, True).over(later)).alias(c) for c in ("symbol", "name")],
    )
    # The struct is null before the first row only.
    before = F.lag(F.struct("symbol", "name")).over(by_coin)
    starts = filled.withColumn("before", before).where(~F.col("before").eqNullSafe(F.struct("symbol", "name")))
    return starts.select(
        "coin_id",
        F.col("snapshot_date").alias("valid_from"),
        F.date_sub(F.lead("snapshot_date").over(by_coin), 1).alias("valid_to"),
        "symbol",
        "name",
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the source tables; tests compare the jobs with it.

HOURLY_CANDLES_SQL = f"""
WITH s AS (
  SELECT coin_id, extracted_at, arg_max(current_price, row(landed_at, current_price)) AS price
  FROM ({BRONZE_TYPED_SQL.replace("  source_file" + chr(10), "  source_file, landed_at" + chr(10))})
  WHERE valid AND extracted_at IS NOT NULL GROUP BY ALL
)
SELECT coin_id, date_trunc('hour', extracted_at) AS hour_start, count(*) AS snapshots,
  arg_min(price, extracted_at) AS open_price, max(price) AS high_price, min(price) AS low_price,
  arg_max(price, extracted_at) AS close_price
FROM s GROUP BY ALL
"""

MARKET_INDEX_SQL = """
WITH RECURSIVE d AS (
  SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS before,
    row_number() OVER (ORDER BY snapshot_date) AS n
  FROM (SELECT DISTINCT snapshot_date FROM silver_markets)
),
r AS (
  SELECT d.snapshot_date, d.n, count(p.coin_id) AS coins,
    sum((s.current_price / p.current_price - 1) * 100 * p.market_cap) / sum(p.market_cap) AS return_pct
  FROM d JOIN silver_markets s USING (snapshot_date)
  LEFT JOIN silver_markets p ON p.coin_id = s.coin_id AND p.snapshot_date = d.before AND p.market_cap > 0
  GROUP BY ALL
),
i AS (
  SELECT n, snapshot_date, coins, return_pct, 100.0::DOUBLE AS index_value FROM r WHERE n = 1
  UNION ALL
  SELECT r.n, r.snapshot_date, r.coins, r.return_pct, i.index_value * (1 + coalesce(r.return_pct, 0) / 100)
  FROM r JOIN i ON r.n = i.n + 1
)
SELECT snapshot_date, coins, return_pct, index_value FROM i
"""

COIN_RISK_PROFILE_SQL = """
WITH m AS (
  SELECT s.coin_id, s.snapshot_date, s.current_price / p.current_price - 1 AS move
  FROM silver_markets s JOIN silver_markets p ON p.coin_id = s.coin_id AND p.snapshot_date = s.snapshot_date - 1
),
b AS (
  SELECT m.coin_id, count(*) AS n, covar_pop(m.move, k.move) AS together, var_pop(k.move) AS lead, var_pop(m.move) AS own
  FROM m JOIN m k ON k.snapshot_date = m.snapshot_date AND k.coin_id = 'bitcoin' GROUP BY m.coin_id
),
f AS (
  SELECT s.coin_id, s.snapshot_date AS trough_day, p.snapshot_date AS peak_day,
    (s.current_price / p.current_price - 1) * 100 AS fall,
    row_number() OVER (PARTITION BY s.coin_id ORDER BY s.current_price / p.current_price, s.snapshot_date, p.snapshot_date) AS n
  FROM silver_markets s JOIN silver_markets p ON p.coin_id = s.coin_id AND p.snapshot_date <= s.snapshot_date
)
SELECT f.coin_id, coalesce(b.n, 0) AS paired_days,
  CASE WHEN b.n >= 2 AND lead > 0 THEN together / lead END AS btc_beta,
  CASE WHEN b.n >= 2 AND lead > 0 AND own > 0 THEN together / sqrt(lead) / sqrt(own) END AS btc_correlation,
  fall AS max_drawdown_pct, peak_day, trough_day
FROM f LEFT JOIN b USING (coin_id) WHERE f.n = 1
"""

COIN_IDENTITY_HISTORY_SQL = """
WITH n AS (
  SELECT coin_id, snapshot_date, upper(symbol) AS s, trim(name, ' ') AS m FROM silver_markets
),
f AS (
  SELECT coin_id, snapshot_date,
    coalesce(last_value(s IGNORE NULLS) OVER w, first_value(s IGNORE NULLS) OVER l) AS symbol,
    coalesce(last_value(m IGNORE NULLS) OVER w, first_value(m IGNORE NULLS) OVER l) AS name
  FROM n
  WINDOW w AS (PARTITION BY coin_id ORDER BY snapshot_date ROWS UNBOUNDED PRECEDING),
    l AS (PARTITION BY coin_id ORDER BY snapshot_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
c AS (
  SELECT *, row_number() OVER w AS k, lag(symbol) OVER w AS s0, lag(name) OVER w AS m0
  FROM f WINDOW w AS (PARTITION BY coin_id ORDER BY snapshot_date)
)
SELECT coin_id, snapshot_date AS valid_from,
  lead(snapshot_date) OVER (PARTITION BY coin_id ORDER BY snapshot_date) - 1 AS valid_to, symbol, name
FROM c WHERE k = 1 OR symbol IS DISTINCT FROM s0 OR name IS DISTINCT FROM m0
"""
