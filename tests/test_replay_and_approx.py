"""The landing-day backfill against a literal day-by-day replay, the
approximate jobs against their error bounds, and pages-to-Gold against the
reference SQL over Bronze plus plain-Python normalised pages."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd
import pytest

from quotelake.operators import silver as silver_ops
from quotelake.plans import jobs, queries
from tests import bruteforce_payloads as bf
from tests.compare import assert_same_rows, rows_of_spark

KEY = ["coin_id", "snapshot_date"]


def typed_bronze_frame(folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW bronze_markets AS SELECT * FROM read_parquet('{folder}/bronze_markets.parquet')")
    sql = silver_ops.BRONZE_TYPED_SQL.replace(
        "  source_file\nFROM bronze_markets", "  source_file, landed_at\nFROM bronze_markets"
    )
    return con.execute(sql).fetchdf()


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_backfill_equals_a_literal_replay(spark, request, tables):
    folder = request.getfixturevalue(tables)
    typed = typed_bronze_frame(folder)
    typed = typed[typed["valid"]].copy()
    typed["landing_day"] = typed["landed_at"].dt.tz_convert("UTC").dt.date
    typed["snapshot_date"] = pd.to_datetime(typed["snapshot_date"]).dt.date
    order = ["extracted_at"] + [c for c in silver_ops.TIE_ORDER if c != "extracted_at"]
    stored = duckdb.connect().execute(
        f"SELECT coin_id, snapshot_date FROM read_parquet('{folder}/silver_markets.parquet')"
    ).fetchall()
    held = {(c, d) for c, d in stored}
    chosen = {}
    for day in sorted(typed["landing_day"].unique()):
        landed = typed[typed["landing_day"] <= day]
        # Newest extraction first, ties by the remaining columns, all
        # descending with NULLs last; the first row of each key is kept.
        landed = landed.sort_values(order, ascending=False, na_position="last", kind="mergesort")
        for row in landed.drop_duplicates(KEY).itertuples(index=False):
            key = (row.coin_id, row.snapshot_date)
            if key not in held:
                held.add(key)
                chosen[key] = (row.current_price, row.extracted_at.to_pydatetime().replace(tzinfo=None))
    result = queries.silver_backfill_by_landing_day(spark, folder)
    got = {
        (r.coin_id, r.snapshot_date): (r.current_price, r.extracted_at)
        for r in result.join(queries.silver_of(spark, folder).select(*KEY), KEY, "left_anti").collect()
    }
    assert got == chosen


def test_approx_distinct_within_five_percent(spark, sf001):
    got = {r.dt: (r.approx_coins, r.rows) for r in queries.approx_distinct_coins_per_day(spark, sf001).collect()}
    con = duckdb.connect()
    exact = dict(
        (d, (n, rows))
        for d, n, rows in con.execute(
            f"SELECT dt, COUNT(DISTINCT coin_id), COUNT(*) FROM read_parquet('{sf001}/bronze_markets.parquet') GROUP BY dt"
        ).fetchall()
    )
    assert got.keys() == exact.keys()
    for d, (approx, rows) in got.items():
        n, want_rows = exact[d]
        assert rows == want_rows and abs(approx - n) <= 0.05 * n


def test_quantiles_within_rank_tolerance(spark, sf001):
    con = duckdb.connect()
    values: dict = {}
    for day, pct in con.execute(
        f"SELECT snapshot_date, price_change_pct_24h FROM read_parquet('{sf001}/silver_markets.parquet')"
    ).fetchall():
        values.setdefault(day, [])
        if pct is not None:
            values[day].append(pct)
    got = queries.approx_price_change_quantiles(spark, sf001).collect()
    assert {r.snapshot_date for r in got} == set(values)
    for r in got:
        xs = sorted(values[r.snapshot_date])
        assert r.n == len(xs)
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            if not xs:
                assert v is None
                continue
            target = math.ceil(q * len(xs))
            slack = max(1, 0.01 * len(xs))
            positions = [i + 1 for i, x in enumerate(xs) if x == v]
            assert positions and any(abs(p - target) <= slack for p in positions)


def test_pages_to_gold_matches_reference_sql(spark, sf001, tmp_path):
    con = duckdb.connect()
    pages = con.execute(
        f"SELECT payload_id, run_clock, body FROM read_parquet('{sf001}/market_payloads.parquet')"
    ).fetchall()
    rows = [r for pid, clock, body in pages for r in bf.normalize(pid, clock, body)]
    frame = pd.DataFrame(rows)
    frame["dt"] = frame["snapshot_date"]
    frame["source_file"] = frame["batch_file"]
    frame["landed_at"] = pd.Timestamp(dt.datetime.now(dt.timezone.utc))
    frame = frame.drop(columns=["payload_id", "batch_file"])
    extra = tmp_path / "ingested.parquet"
    frame.to_parquet(extra)
    con.execute("SET TimeZone = 'UTC'")
    con.execute(
        f"CREATE VIEW bronze_markets AS SELECT * FROM read_parquet('{sf001}/bronze_markets.parquet') "
        f"UNION ALL BY NAME SELECT * FROM read_parquet('{extra}')"
    )
    con.execute(f"CREATE VIEW silver_markets AS SELECT * FROM read_parquet('{sf001}/silver_markets.parquet')")
    want = [tuple(r) for r in con.execute(jobs.DAILY_REFRESH_SQL).fetchall()]
    got = rows_of_spark(queries.end_to_end_from_payloads(spark, sf001))
    from tests.compare import _norm

    assert_same_rows(got, [tuple(_norm(v) for v in r) for r in want])