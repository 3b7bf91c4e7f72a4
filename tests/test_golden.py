"""Hand-derived golden tables: twelve Bronze rows covering the edge cases of
the Silver load, the quality report and the Gold tables."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from quotelake.operators.gold import coin_performance, market_overview
from quotelake.operators.quality import quality_report
from quotelake.operators.silver import new_silver_rows, rebuild_diff, rebuild_silver
from quotelake.plans import jobs
from quotelake.plans.lake import Lake
from quotelake.schemas import BRONZE, BRONZE_COLUMNS
from quotelake.session import new_run_folder, saved

# Made up for the test: (row, coin_id, symbol, day, time, price, cap, volume,
# high, low, change_24h).
ROWS = [
    (1, "bitcoin", "BTC", "2026-06-01", "10:00", 100.0, 5000, 500, 110.0, 90.0, 1.0),
    (2, "bitcoin", "BTC", "2026-06-01", "12:00", 200.0, 6000, 600, 220.0, 180.0, 2.0),
    (3, "ethereum", "ETH", "2026-06-01", "10:00", 50.0, 3000, 150, 55.0, 45.0, -4.0),
    (4, "ethereum", "ETH", "2026-06-01", "12:00", 0.0, 9999, 1, 1.0, 1.0, 9.0),
    (5, "alpha", "ALP", "2026-06-01", "10:00", 2.0, 1000, 250, 3.0, 1.0, 8.0),
    (6, None, "NUL", "2026-06-01", "10:00", 7.0, 10, 1, 7.0, 7.0, 0.0),
    (7, "beta", "BET", "2026-06-01", "10:00", None, 10, 1, None, None, 0.0),
    (8, "bitcoin", "BTC", "2026-06-02", "10:00", 250.0, 8000, 400, 275.0, 225.0, 5.0),
    (9, "alpha", "ALP", "2026-06-02", "10:00", 4.0, 2000, None, None, 3.0, 5.0),
    (10, "gamma", "GAM", "2026-06-02", "10:00", 1.0, 0, 10, 1.0, 1.0, None),
    (11, "delta", "DEL", "2026-06-02", "10:00", -1.0, 50, 5, 1.0, 1.0, -50.0),
    (12, "gamma", "GAM", "2026-06-03", "10:00", 1.0, None, None, 1.0, 1.0, None),
]


def bronze_rows(spark, which=None, overrides=None):
    out = []
    for r in ROWS:
        row_id, coin, sym, day, time, price, cap, vol, high, low, pct = r
        if which is not None and row_id not in which:
            continue
        rec = dict.fromkeys(BRONZE_COLUMNS)
        rec.update(
            coin_id=coin,
            symbol=sym,
            name=sym,
            current_price=price,
            market_cap=cap,
            total_volume=vol,
            high_24h=high,
            low_24h=low,
            price_change_pct_24h=pct,
            extracted_at=f"{day}T{time}:00.000000Z",
            snapshot_date=day,
            dt=day,
            source_file=f"coins_markets_{day.replace('-', '')}T{time.replace(':', '')}00Z.parquet",
            landed_at=dt.datetime(2026, 6, 4),
        )
        rec.update((overrides or {}).get(row_id, {}))
        out.append(tuple(rec[c] for c in BRONZE_COLUMNS))
    return spark.createDataFrame(out, BRONZE)


def prices(df):
    return sorted((r.coin_id, str(r.snapshot_date), r.current_price) for r in df.collect())


ALL_LOADED = [
    ("alpha", "2026-06-01", 2.0),
    ("alpha", "2026-06-02", 4.0),
    ("bitcoin", "2026-06-01", 200.0),
    ("bitcoin", "2026-06-02", 250.0),
    ("ethereum", "2026-06-01", 50.0),
    ("gamma", "2026-06-02", 1.0),
    ("gamma", "2026-06-03", 1.0),
]


def test_silver_rebuild_keeps_latest_valid_row(spark):
    assert prices(rebuild_silver(bronze_rows(spark))) == ALL_LOADED


def test_first_load_wins_over_later_snapshots(spark):
    lake = Lake(spark, new_run_folder(spark, "golden-first-load"))
    early = bronze_rows(spark, which={r[0] for r in ROWS if r[4] == "10:00"})
    jobs.load_silver(early, lake)
    jobs.load_silver(bronze_rows(spark), lake)
    got = prices(lake.silver.read())
    want = [x if x[:2] != ("bitcoin", "2026-06-01") else ("bitcoin", "2026-06-01", 100.0) for x in ALL_LOADED]
    assert got == sorted(want)
    assert new_silver_rows(bronze_rows(spark), lake.silver.read()).count() == 0


def test_unreadable_last_updated_loads_as_null(spark):
    bronze = bronze_rows(spark, which={5}, overrides={5: {"last_updated": "not-a-date"}})
    (row,) = rebuild_silver(bronze).collect()
    assert row.coin_id == "alpha" and row.last_updated is None


def test_unreadable_day_fails_the_load_and_appends_nothing(spark):
    lake = Lake(spark, new_run_folder(spark, "golden-bad-day"))
    bronze = bronze_rows(spark, overrides={5: {"snapshot_date": "2026-02-30"}})
    with pytest.raises(Exception, match="snapshot_date"):
        jobs.load_silver(bronze, lake)
    assert lake.silver.read().count() == 0


def test_rebuild_diff_stops_only_at_valid_rows_without_a_day(spark):
    def diff(overrides):
        bronze = saved(bronze_rows(spark, overrides=overrides), "golden-diff-bronze")
        found = rebuild_diff(stored, rebuild_silver(bronze)).collect()
        return [(r.coin_id, r.stored_price, r.rebuilt_price) for r in found]

    stored = saved(rebuild_silver(bronze_rows(spark, which={1, 3})), "golden-diff-silver")
    # Row 6 has no id, so it may lack a day too.
    assert diff({6: {"snapshot_date": None}}) == [("bitcoin", 100.0, 200.0)]
    with pytest.raises(Exception, match="no readable snapshot_date"):
        diff({5: {"snapshot_date": None}})


def test_quality_report(spark):
    got = {
        str(r.snapshot_date): (r.rows_loaded, r.null_price_count, r.duplicates_detected, r.min_price, r.max_price)
        for r in quality_report(bronze_rows(spark)).collect()
    }
    assert got == {
        "2026-06-01": (7, 2, 3, 0.0, 200.0),
        "2026-06-02": (4, 1, 0, -1.0, 250.0),
        "2026-06-03": (1, 0, 0, 1.0, 1.0),
    }


def test_market_overview(spark):
    silver = rebuild_silver(bronze_rows(spark))
    got = {str(r.snapshot_date): r for r in market_overview(silver).collect()}
    d1, d2, d3 = got["2026-06-01"], got["2026-06-02"], got["2026-06-03"]
    assert (d1.total_market_cap, d1.total_volume_24h, d1.num_coins) == (10000, 1000, 3)
    assert math.isclose(d1.btc_dominance_pct, 60.0) and math.isclose(d1.eth_dominance_pct, 30.0)
    assert math.isclose(d1.avg_price_change_24h, 2.0)
    assert (d1.top_gainer_symbol, d1.top_gainer_pct_24h) == ("ALP", 8.0)
    assert (d1.top_loser_symbol, d1.top_loser_pct_24h) == ("ETH", -4.0)
    assert (d2.total_market_cap, d2.total_volume_24h, d2.num_coins) == (10000, 410, 3)
    assert math.isclose(d2.btc_dominance_pct, 80.0) and d2.eth_dominance_pct == 0.0
    assert math.isclose(d2.avg_price_change_24h, 5.0)
    assert d2.top_gainer_pct_24h == 5.0 and d2.top_gainer_symbol in {"ALP", "BTC"}
    assert (d2.top_loser_symbol, d2.top_loser_pct_24h) == ("GAM", None)
    assert (d3.total_market_cap, d3.total_volume_24h, d3.num_coins) == (None, None, 1)
    assert d3.btc_dominance_pct is None and d3.eth_dominance_pct is None and d3.avg_price_change_24h is None
    assert (d3.top_gainer_symbol, d3.top_gainer_pct_24h, d3.top_loser_symbol, d3.top_loser_pct_24h) == (
        "GAM",
        None,
        "GAM",
        None,
    )


def test_coin_performance_derived_columns(spark):
    silver = rebuild_silver(bronze_rows(spark))
    got = {
        (r.coin_id, str(r.snapshot_date)): (r.intraday_range_pct, r.volume_to_mcap_ratio)
        for r in coin_performance(silver).collect()
    }

    def close(a, b):
        return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b))

    want = {
        ("bitcoin", "2026-06-01"): (20.0, 0.1),
        ("ethereum", "2026-06-01"): (20.0, 0.05),
        ("alpha", "2026-06-01"): (100.0, 0.25),
        ("bitcoin", "2026-06-02"): (20.0, 0.05),
        ("alpha", "2026-06-02"): (None, None),
        ("gamma", "2026-06-02"): (0.0, None),
        ("gamma", "2026-06-03"): (0.0, None),
    }
    assert got.keys() == want.keys()
    for k, (r, v) in want.items():
        assert close(got[k][0], r) and close(got[k][1], v), k


def test_refresh_stops_at_a_failed_load(spark):
    lake = Lake(spark, new_run_folder(spark, "golden-stop"))
    bronze = bronze_rows(spark, overrides={2: {"snapshot_date": "2026-13-01"}})
    with pytest.raises(Exception, match="snapshot_date"):
        jobs.daily_refresh(bronze, lake)
    assert not lake.silver.exists()
    assert not lake.quality_report.exists()
    assert not lake.market_overview.exists()
    assert not lake.coin_performance.exists()


def test_incremental_refresh_recomputes_the_unreadable_day_from_all_bronze(spark):
    from quotelake.operators.quality import quality_report as report

    # Made-up rows: unreadable days in an early and a late day partition.
    bronze = bronze_rows(
        spark,
        overrides={
            7: {"snapshot_date": "06/01/2026"},
            11: {"snapshot_date": "2026-02-30"},
            12: {"dt": "2026-06-09"},
        },
    )
    lake = Lake(spark, new_run_folder(spark, "golden-incremental-null-day"))
    jobs.daily_refresh(bronze.where("dt < '2026-06-02'"), lake)
    jobs.incremental_refresh(bronze, lake, "2026-06-02", "2026-06-30")
    got = {r.snapshot_date: tuple(r)[1:] for r in jobs.read_quality_report(lake).collect()}
    want = {r.snapshot_date: tuple(r)[1:] for r in report(bronze).collect()}
    assert got == want and None in got


def test_anomaly_threshold_is_exact(spark):
    from quotelake.operators.quality import quality_anomalies
    from quotelake.schemas import QUALITY_REPORT

    # Made-up report rows: a fall of exactly 20% is no drop, one row more is.
    report = spark.createDataFrame(
        [
            (dt.date(2026, 6, 1), 100, 5, 0, 1.0, 2.0),
            (dt.date(2026, 6, 2), 80, 5, 0, 1.0, 2.0),
            (dt.date(2026, 6, 4), 63, 6, 0, 1.0, 2.0),
        ],
        QUALITY_REPORT,
    )
    got = {r.snapshot_date: (r.prev_date, r.rows_drop, r.null_rise) for r in quality_anomalies(report).collect()}
    assert got == {
        dt.date(2026, 6, 2): (dt.date(2026, 6, 1), False, False),
        dt.date(2026, 6, 4): (dt.date(2026, 6, 2), True, True),
    }
