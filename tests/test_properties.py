"""Properties over generated Bronze rows: unique keys, the same result for
any partitioning, nothing new on a second load, and movers that respect
their ordering rules."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quotelake.operators.gold import market_overview
from quotelake.operators.silver import new_silver_rows, rebuild_silver
from quotelake.schemas import BRONZE, BRONZE_COLUMNS

COINS = [None, "", "a", "b", "bitcoin", "ethereum"]
DAYS = ["2026-06-01", "2026-06-02"]
CLOCKS = ["2026-06-01T10:00:00Z", "2026-06-01T10:00:00.5Z", "2026-06-01T12:00:00+02:00", "junk", None]
PRICES = [None, float("nan"), -1.0, 0.0, 1.5, 2.0, 3.25]
CAPS = [None, 0, 10, 2500]
PCTS = [None, -1.0, 0.0, 2.5, 7.75]

row = st.tuples(
    st.sampled_from(COINS),
    st.sampled_from(["A", "B", None]),
    st.sampled_from(DAYS),
    st.sampled_from(CLOCKS),
    st.sampled_from(PRICES),
    st.sampled_from(CAPS),
    st.sampled_from(PCTS),
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, rows):
    out = []
    for coin, sym, day, clock, price, cap, pct in rows:
        rec = dict.fromkeys(BRONZE_COLUMNS)
        rec.update(
            coin_id=coin,
            symbol=sym,
            current_price=price,
            market_cap=cap,
            price_change_pct_24h=pct,
            extracted_at=clock,
            snapshot_date=day,
            dt=day,
            source_file="f",
            landed_at=dt.datetime(2026, 6, 3),
        )
        out.append(tuple(rec[c] for c in BRONZE_COLUMNS))
    return spark.createDataFrame(out, BRONZE)


def as_set(df):
    return {tuple(("nan",) if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.collect()}


@SETTINGS
@given(rows=st.lists(row, max_size=25), parts=st.integers(1, 5))
def test_rebuild_keys_unique_and_partitioning_free(spark, rows, parts):
    bronze = frame(spark, rows)
    rebuilt = rebuild_silver(bronze)
    got = rebuilt.collect()
    keys = [(r.coin_id, r.snapshot_date) for r in got]
    assert len(keys) == len(set(keys))
    assert as_set(rebuild_silver(bronze.repartition(parts))) == as_set(rebuilt)
    assert new_silver_rows(bronze, rebuilt).count() == 0


@SETTINGS
@given(rows=st.lists(row, max_size=25))
def test_rebuild_keeps_newest_valid_row(spark, rows):
    bronze = frame(spark, rows)
    got = {(r.coin_id, r.snapshot_date): r for r in rebuild_silver(bronze).collect()}
    valid = [r for r in rows if r[0] is not None and r[4] is not None and not math.isnan(r[4]) and r[4] > 0]
    assert set(got) == {(r[0], dt.date.fromisoformat(r[2])) for r in valid}
    for key, chosen in got.items():
        same_key = [r for r in valid if (r[0], dt.date.fromisoformat(r[2])) == key]
        parsed = [typed_clock(r[3]) for r in same_key]
        assert chosen.extracted_at == max((p for p in parsed if p is not None), default=None)


def typed_clock(text):
    if text is None or text == "junk":
        return None
    return dt.datetime.fromisoformat(text).astimezone(dt.timezone.utc).replace(tzinfo=None)


@SETTINGS
@given(rows=st.lists(row, min_size=1, max_size=25))
def test_overview_movers_respect_ordering(spark, rows):
    silver = rebuild_silver(frame(spark, rows))
    by_day: dict = {}
    for r in silver.collect():
        by_day.setdefault(r.snapshot_date, []).append(r)
    for o in market_overview(silver).collect():
        members = by_day[o.snapshot_date]
        assert o.num_coins == len(members)
        pcts = [m.price_change_pct_24h for m in members]
        known = [p for p in pcts if p is not None]
        assert o.top_gainer_pct_24h == (max(known) if known else None)
        assert o.top_loser_pct_24h == (None if None in pcts else min(pcts))
        assert o.top_gainer_symbol in {m.symbol for m in members if m.price_change_pct_24h == o.top_gainer_pct_24h}
        assert o.top_loser_symbol in {m.symbol for m in members if m.price_change_pct_24h == o.top_loser_pct_24h}
