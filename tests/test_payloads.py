"""Page validation, normalisation and field profile, checked against a
plain-Python restatement on made-up pages and on the landed pages."""

from __future__ import annotations

import json
import math
import os

import duckdb
import pytest

from quotelake.schemas import PAYLOADS
from quotelake.sources.payloads import check_pages, field_profile, normalize_pages, page_verdicts
from tests import bruteforce_payloads as bf


def coin(**fields):
    """A made-up coin object with every whitelisted field."""
    base = {api: 1 for api, _, _ in bf.FIELDS}
    base.update(id="coin-x", symbol="cx", name="Coin X", last_updated="2026-06-01T00:00:00.000Z")
    base.update(fields)
    return base


# Made-up page bodies covering each verdict.
MADE_UP_PAGES = [
    (1, json.dumps([coin()])),
    (2, "[]"),
    (3, json.dumps({"status": {"error_code": 429}})),
    (4, '[{"id": "cut-off'),
    (5, "null"),
    (6, json.dumps([{k: v for k, v in coin().items() if k != "ath"}])),
    (7, json.dumps([coin(ath=None), {k: v for k, v in coin().items() if k != "ath"}])),
    (8, json.dumps([coin(extra={"nested": True}, roi={"times": 2})])),
    (9, json.dumps([1, coin()])),
    (10, '"text"'),
]


def pages_frame(spark, rows, run_clock="2026-06-01T23:30:00-04:00"):
    data = [(pid, f"markets_{pid}.json", run_clock, 1, 250, body) for pid, body in rows]
    return spark.createDataFrame(data, PAYLOADS)


def test_verdicts_on_made_up_pages(spark):
    got = {r.payload_id: (r.accepted, r.reason, list(r.missing_fields)) for r in page_verdicts(
        check_pages(pages_frame(spark, MADE_UP_PAGES))).collect()}
    assert got == {pid: bf.verdict(body) for pid, body in MADE_UP_PAGES}
    assert got[6] == (False, "missing_field", ["ath"])
    assert got[7][0] and got[9][0]


def test_number_reading_on_made_up_values(spark):
    prices = [100, "1.5", "n/a", "NaN", None]
    caps = [2.5, 3.5, "12.7", 1e3, "x"]
    body = json.dumps([coin(symbol="btc", current_price=p, market_cap=c) for p, c in zip(prices, caps)])
    rows = normalize_pages(check_pages(pages_frame(spark, [(1, body)]))).collect()
    assert [r.current_price for r in rows] == [100.0, 1.5, None, None, None]
    assert [r.market_cap for r in rows] == [2, 4, 13, 1000, None]
    assert {r.symbol for r in rows} == {"BTC"}
    assert {r.extracted_at for r in rows} == {"2026-06-02T03:30:00.000000Z"}
    assert {r.snapshot_date for r in rows} == {"2026-06-02"}
    assert {r.batch_file for r in rows} == {"coins_markets_20260602T033000Z.parquet"}


def landed_pages(folder):
    path = os.path.join(folder, "market_payloads.parquet")
    return duckdb.connect().execute(
        f"SELECT payload_id, run_clock, body FROM read_parquet('{path}') ORDER BY payload_id"
    ).fetchall()


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12)
    return a == b


@pytest.mark.parametrize("tables", ["sf001", "odd", "sf01"])
def test_landed_pages_match_plain_python(spark, request, tables):
    if tables == "sf01":
        folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    else:
        folder = request.getfixturevalue(tables)
    pages = landed_pages(folder)
    frame = spark.read.schema(PAYLOADS).parquet(os.path.join(folder, "market_payloads.parquet"))
    checked = check_pages(frame)

    verdicts = {r.payload_id: (r.accepted, r.reason, list(r.missing_fields)) for r in page_verdicts(checked).collect()}
    assert verdicts == {pid: bf.verdict(body) for pid, _, body in pages}

    want = [row for pid, clock, body in pages for row in bf.normalize(pid, clock, body)]
    got = [r.asDict() for r in normalize_pages(checked).collect()]
    key = lambda r: (r["payload_id"], r["coin_id"] or "", str(r["current_price"]), str(r["market_cap"]),
                     str(r["last_updated"]), str(r["total_volume"]), str(r["ath"]))
    assert len(got) == len(want)
    for g, w in zip(sorted(got, key=key), sorted(want, key=key)):
        bad = {c: (g[c], w[c]) for c in w if not same(g[c], w[c])}
        assert not bad, (g["payload_id"], g["coin_id"], bad)

    prof = {r.field: (r.elements, r.absent, r.null_value, r.unparseable, r.usable) for r in field_profile(checked).collect()}
    assert prof == bf.profile([body for _, _, body in pages])
