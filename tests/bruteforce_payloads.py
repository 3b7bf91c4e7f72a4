"""Plain-Python restatement of page validation and normalisation, used only
to check the Spark jobs element by element."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_EVEN, Decimal, InvalidOperation

FIELDS = [
    ("id", "coin_id", "text"),
    ("symbol", "symbol", "upper"),
    ("name", "name", "text"),
    ("current_price", "current_price", "double"),
    ("market_cap", "market_cap", "long"),
    ("market_cap_rank", "market_cap_rank", "long"),
    ("total_volume", "total_volume", "long"),
    ("high_24h", "high_24h", "double"),
    ("low_24h", "low_24h", "double"),
    ("price_change_percentage_24h_in_currency", "price_change_pct_24h", "double"),
    ("price_change_percentage_7d_in_currency", "price_change_pct_7d", "double"),
    ("price_change_percentage_30d_in_currency", "price_change_pct_30d", "double"),
    ("circulating_supply", "circulating_supply", "double"),
    ("total_supply", "total_supply", "double"),
    ("max_supply", "max_supply", "double"),
    ("ath", "ath", "double"),
    ("ath_change_percentage", "ath_change_percentage", "double"),
    ("atl", "atl", "double"),
    ("atl_change_percentage", "atl_change_percentage", "double"),
    ("last_updated", "last_updated", "text"),
]
NUMERIC = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


def _reject_constant(name):
    raise ValueError(name)


def parse(body: str):
    """('ok', value) or ('bad', None); NaN/Infinity literals are not JSON."""
    try:
        return "ok", json.loads(body, parse_constant=_reject_constant)
    except (ValueError, TypeError):
        return "bad", None


def verdict(body: str):
    status, value = parse(body)
    if status == "bad":
        return False, "not_json", []
    if not isinstance(value, list):
        return False, "not_array", []
    if not value:
        return False, "empty", []
    missing = sorted(
        api for api, _, _ in FIELDS if not any(isinstance(e, dict) and api in e for e in value)
    )
    if missing:
        return False, "missing_field", missing
    return True, "ok", []


def _number_text(v):
    if isinstance(v, bool) or v is None or isinstance(v, (dict, list)):
        return None
    if isinstance(v, (int, float)):
        return repr(v) if isinstance(v, float) else str(v)
    if isinstance(v, str) and NUMERIC.match(v):
        return v.strip()
    return None


def read_double(v):
    t = _number_text(v)
    return None if t is None else float(t)


def read_long(v):
    t = _number_text(v)
    if t is None:
        return None
    try:
        n = int(Decimal(t).quantize(Decimal(1), rounding=ROUND_HALF_EVEN))
    except InvalidOperation:
        return None
    return n if LONG_MIN <= n <= LONG_MAX else None


def read_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v) if isinstance(v, (dict, list)) else str(v)


def normalize(payload_id: int, run_clock: str, body: str):
    accepted, _, _ = verdict(body)
    if not accepted:
        return []
    ts = dt.datetime.fromisoformat(run_clock).astimezone(dt.timezone.utc)
    extracted = ts.strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    day = ts.strftime("%Y-%m-%d")
    batch = "coins_markets_" + ts.strftime("%Y%m%dT%H%M%SZ") + ".parquet"
    rows = []
    for e in json.loads(body):
        e = e if isinstance(e, dict) else {}
        rec = {}
        for api, col, kind in FIELDS:
            v = e.get(api)
            if kind == "double":
                rec[col] = read_double(v)
            elif kind == "long":
                rec[col] = read_long(v)
            elif kind == "upper":
                t = read_text(v)
                rec[col] = t.upper() if t is not None else None
            else:
                rec[col] = read_text(v)
        rec.update(extracted_at=extracted, snapshot_date=day, payload_id=payload_id, batch_file=batch)
        rows.append(rec)
    return rows


def profile(bodies):
    counts = {api: [0, 0, 0] for api, _, _ in FIELDS}
    elements = 0
    for body in bodies:
        if not verdict(body)[0]:
            continue
        for e in json.loads(body):
            elements += 1
            e = e if isinstance(e, dict) else {}
            for api, _, kind in FIELDS:
                if api not in e:
                    counts[api][0] += 1
                elif e[api] is None:
                    counts[api][1] += 1
                elif kind == "double" and read_double(e[api]) is None:
                    counts[api][2] += 1
                elif kind == "long" and read_long(e[api]) is None:
                    counts[api][2] += 1
    return {
        api: (elements, a, n, u, elements - a - n - u) for api, (a, n, u) in counts.items()
    }
