"""Daily reports refreshed from new loads only.

The quality report describes Bronze and the market overview Silver. Instead of
reading either again after each load, the lake keeps what each load adds to each day:
counts, sums, extremes and movers, which merge. A refresh

1. reads the rows of loads that are not counted yet, and adds them up by load and day;
2. merges them with the stored parts of the days they touch;
3. replaces those days in the report, and only then stores the new parts.

So a refresh that stops part-way counts the same loads again, to the same result,
and one without new loads changes nothing. Distinct coins do not add up: each
(day, coin) pair is stored once, and pairs are counted for touched days only.

A rebuild, a compaction or replaced days change rows already counted; then all
loads are counted anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions import nan_to_null, safe_date
from quotelake.operators.gold import finish_overview, merged_overview, overview_parts
from quotelake.operators.quality import merged_quality, quality_parts
from quotelake.plans.jobs import backfill_silver
from quotelake.plans.lake import DayTable, Lake, LoggedTable
from quotelake.schemas import BRONZE_COLUMNS, MARKET_OVERVIEW, QUALITY_REPORT
from quotelake.session import saved


def _new_loads(table: LoggedTable, parts: LoggedTable) -> tuple[list[str], bool]:
    """Ids of the loads to count, and whether the stored parts still hold.

    Both lists have one short id for each load, as the load log has.
    """
    live = {r.load_id: r.kind for r in table.live_loads() if r.rows}
    counted = {r[0] for r in parts.read().select("counted").distinct().collect()}
    fresh = sorted(live.keys() - counted)
    if counted - live.keys() or any(live[x] == "days" for x in fresh):
        return sorted(live), False
    return fresh, True


def _on_days(rows: DataFrame) -> Column:
    """Condition for the days that ``rows`` have: at most one value per calendar day."""
    days = [r[0] for r in rows.select("snapshot_date").distinct().collect()]
    known = F.col("snapshot_date").isin([d for d in days if d is not None])
    return known | F.col("snapshot_date").isNull() if None in days else known


def _merge(fresh: DataFrame, parts: LoggedTable, report: DayTable, merged, hold: bool) -> int:
    """Refresh ``report`` for the days of ``fresh`` parts, then store these."""
    if hold:
        together = fresh.unionByName(parts.read().where(_on_days(fresh)))
        changed = report.replace_days(merged(together)).rows
        parts.append(fresh)
    else:
        changed = report.replace(merged(fresh)).rows
        parts.replace(fresh)
    return changed


def refresh_overview(lake: Lake) -> int:
    """Bring the market overview up to date with Silver; returns days refreshed."""
    loads, hold = _new_loads(lake.silver, lake.overview_parts)
    if not loads and hold:
        return 0
    fresh = saved(overview_parts(lake.silver.read_loads(loads), "load_id"), "overview-parts")

    def merged(parts: DataFrame) -> DataFrame:
        return finish_overview(merged_overview(parts)).select(*MARKET_OVERVIEW.names)

    return _merge(fresh, lake.overview_parts, lake.market_overview, merged, hold)


def refresh_quality(lake: Lake) -> int:
    """Bring the quality report up to date with Bronze; returns days refreshed."""
    loads, hold = _new_loads(lake.bronze, lake.quality_parts)
    if not loads and hold:
        return 0
    rows = lake.bronze.read_loads(loads).select(
        "load_id", safe_date("snapshot_date").alias("snapshot_date"), "coin_id", nan_to_null("current_price").alias("price")
    )
    fresh = saved(quality_parts(rows, "load_id"), "quality-parts")
    touched = _on_days(fresh)
    pairs = rows.where("coin_id IS NOT NULL").select("snapshot_date", "coin_id").distinct()
    if hold:
        seen = lake.seen_coins.read().where(touched).select(F.col("snapshot_date").alias("day"), F.col("coin_id").alias("coin"))
        same = F.col("snapshot_date").eqNullSafe(F.col("day")) & (F.col("coin_id") == F.col("coin"))
        lake.seen_coins.append(pairs.join(seen, same, "left_anti"))
    else:
        lake.seen_coins.replace(pairs)
    coins = lake.seen_coins.read().where(touched).groupBy(F.col("snapshot_date").alias("day")).agg(F.count(F.lit(1)).alias("coins"))

    def merged(parts: DataFrame) -> DataFrame:
        totals = merged_quality(parts).join(coins, F.col("snapshot_date").eqNullSafe(F.col("day")), "left")
        repeated = F.col("rows_loaded") - F.coalesce("coins", F.lit(0))
        return totals.withColumn("duplicates_detected", repeated).select(*QUALITY_REPORT.names)

    return _merge(fresh, lake.quality_parts, lake.quality_report, merged, hold)


def load_landed_days(bronze: DataFrame, lake: Lake) -> int:
    """Take Bronze rows that landed since the last call through the lake: one Bronze and
    one Silver load for each UTC landing day, in order, then both reports.

    ``bronze`` holds whole landing days, which are over. Days already loaded are skipped,
    and so is what a stopped call had finished. Returns the number of new days.
    """
    day = F.date_format("landed_at", "yyyy-MM-dd")
    loaded = lake.bronze.named()
    # One value per landing day.
    found = sorted(r[0] for r in bronze.select(day).where("landed_at IS NOT NULL").distinct().collect())
    new = [d for d in found if d not in loaded]
    rows = bronze.where(day.isin(new)).select(*BRONZE_COLUMNS, day.alias("landing_day"))
    unknown = {c: F.lit(None).cast("long") for c in ("payload_id", "upload_id")}
    lake.bronze.append_many(rows.withColumns(unknown), "landing_day", new, named=True)
    backfill_silver(bronze, lake)
    refresh_quality(lake)
    refresh_overview(lake)
    return len(new)


def both_reports(lake: Lake) -> DataFrame:
    """Quality report and market overview side by side, for days in either."""
    overview = lake.market_overview.read().withColumnRenamed("snapshot_date", "day")
    joined = lake.quality_report.read().join(overview, F.col("snapshot_date").eqNullSafe(F.col("day")), "full")
    return joined.withColumn("snapshot_date", F.coalesce("snapshot_date", "day")).drop("day")
