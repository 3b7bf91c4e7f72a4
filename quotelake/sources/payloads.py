"""Landed API pages: validation, normalisation into Bronze rows, profiling.

A page body is parsed once, as a VARIANT, then read as an array of
string-valued maps: every JSON scalar or nested value becomes its text, a JSON
null stays a present key with a NULL value, and an element that is not an
object becomes a NULL map (it has no keys). Everything after is built-in
column work; a page is one row, so no shuffle is involved until the write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions import (
    batch_file_name,
    iso_utc,
    lenient_double,
    lenient_long,
    safe_timestamp,
    utc_day,
)
from quotelake.schemas import API_FIELDS, DOUBLE_COLUMNS, FIELD_MAP, INGESTED_COLUMNS, LONG_COLUMNS

ELEMENTS_TYPE = "array<map<string,string>>"


def _has_key(m: Column, field: str | Column) -> Column:
    f = F.lit(field) if isinstance(field, str) else field
    return F.coalesce(F.map_contains_key(m, f), F.lit(False))


def check_pages(payloads: DataFrame) -> DataFrame:
    """Payload rows plus ``elements`` (the parsed array, NULL unless the body
    is a JSON array), ``reason``, ``accepted`` and ``missing_fields``.

    The reason is the first that applies: 'not_json', 'not_array' (JSON null
    and objects included), 'empty', 'missing_field' (a whitelisted field
    absent from every element; absent from some is fine), else 'ok'.

    The parser ignores text after a complete value, so the body is parsed
    inside an array that ends in the body's own hash, which it cannot contain: it is
    valid if exactly the body's one value and the hash come out. Objects may repeat a key (the last counts).
    Each body is parsed once; later steps select pages and elements with
    generators over these columns rather than with filters, so the optimizer
    never copies the parse into a predicate.
    """
    payloads.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    marker = F.try_variant_get(F.try_element_at("_parts", F.lit(2)), "$", "string")
    whole = (F.size("_parts") == 2) & (marker == F.sha1("body"))
    wanted = F.array(*[F.lit(f) for f in sorted(API_FIELDS)])
    keys = F.array_distinct(F.flatten(F.transform("elements", lambda m: F.coalesce(F.map_keys(m), F.array()))))
    reason = (
        F.when(F.col("_parsed").isNull(), F.lit("not_json"))
        .when(F.col("elements").isNull(), F.lit("not_array"))
        .when(F.size("elements") == 0, F.lit("empty"))
        .when(F.size("_missing") > 0, F.lit("missing_field"))
        .otherwise(F.lit("ok"))
    )
    return (
        payloads.withColumn("_outer", F.try_parse_json(F.concat(F.lit("["), "body", F.lit(',"'), F.sha1("body"), F.lit('"]'))))
        .withColumn("_parts", F.try_variant_get(F.col("_outer"), "$", "array<variant>"))
        .withColumn("_parsed", F.when(whole, F.try_element_at("_parts", F.lit(1))))
        .withColumn("elements", F.try_variant_get(F.col("_parsed"), "$", ELEMENTS_TYPE))
        .withColumn("_missing", F.array_except(wanted, keys))
        .withColumn("reason", reason)
        .drop("_outer", "_parts", "_parsed")
        .withColumn("accepted", F.col("reason") == F.lit("ok"))
        .withColumn(
            "missing_fields",
            F.when(F.col("reason") == F.lit("missing_field"), F.col("_missing")).otherwise(
                F.array().cast("array<string>")
            ),
        )
        .drop("_missing")
    )


def page_verdicts(checked: DataFrame) -> DataFrame:
    """One verdict per page: id, accepted, reason, missing fields (sorted)."""
    return checked.select("payload_id", "accepted", "reason", "missing_fields")


REJECTED_COLUMNS = ("payload_id", "file_name", "run_clock", "page", "per_page", "reason", "missing_fields", "body")


def rejected_pages(checked: DataFrame) -> DataFrame:
    """Rejected pages with their reason, kept whole for the quarantine."""
    page = F.struct(*REJECTED_COLUMNS)
    return checked.select(F.explode(F.when(~F.col("accepted"), F.array(page))).alias("p")).select("p.*")


def accepted_elements(checked: DataFrame, *keep: str) -> DataFrame:
    """One row per element of an accepted page, as ``_m`` (a NULL map for an
    element that is not an object), with the ``keep`` page columns."""
    return checked.select(*keep, F.explode(F.when(F.col("accepted"), F.col("elements"))).alias("_m"))


def _read_field(raw: Column, column: str) -> Column:
    """The text of a field as the value of its Bronze column."""
    if column in DOUBLE_COLUMNS:
        return lenient_double(raw)
    if column in LONG_COLUMNS:
        return lenient_long(raw)
    if column == "symbol":
        return F.upper(raw)
    return raw


def normalize_pages(checked: DataFrame) -> DataFrame:
    """One Bronze row per array element of every accepted page (repeats kept).

    Fields take their Bronze column names, numbers are read leniently (unparseable
    text, 'NaN' and NULL give NULL; integers round half to even), the symbol
    upper-cased, and each row stamped from its page's run clock: extracted_at
    in UTC with six fractional digits, its UTC day, and the batch file name.
    Each field is looked up once, in a step of its own, and then read.
    """
    rows = accepted_elements(checked, "payload_id", "run_clock").select(
        "payload_id",
        safe_timestamp("run_clock").alias("_run_ts"),
        *[F.try_element_at("_m", F.lit(api)).alias(column) for api, column in FIELD_MAP],
    )
    return rows.select(
        *[_read_field(F.col(column), column).alias(column) for _, column in FIELD_MAP],
        iso_utc("_run_ts").alias("extracted_at"),
        utc_day("_run_ts").alias("snapshot_date"),
        "payload_id",
        batch_file_name("_run_ts").alias("batch_file"),
    ).select(*INGESTED_COLUMNS)


def field_profile(checked: DataFrame) -> DataFrame:
    """Per whitelisted API field, over all elements of accepted pages: how
    many elements lack the key, hold JSON null, hold a value normalisation
    cannot read, or hold a usable value. One global aggregate (combined
    map-side), unpivoted to 20 rows."""
    elements = accepted_elements(checked)
    m = F.col("_m")
    aggs = [F.count(F.lit(1)).alias("elements")]
    for i, (api, column) in enumerate(FIELD_MAP):
        raw = F.try_element_at(m, F.lit(api))
        present = _has_key(m, api)
        aggs.append(F.count_if(~present).alias(f"a{i}"))
        aggs.append(F.count_if(present & raw.isNull()).alias(f"n{i}"))
        if column in DOUBLE_COLUMNS or column in LONG_COLUMNS:
            parsed = _read_field(raw, column)
            aggs.append(F.count_if(raw.isNotNull() & parsed.isNull()).alias(f"u{i}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"u{i}"))
    totals = elements.agg(*aggs)
    per_field = F.array(
        *[
            F.struct(
                F.lit(api).alias("field"),
                F.col(f"a{i}").alias("absent"),
                F.col(f"n{i}").alias("null_value"),
                F.col(f"u{i}").alias("unparseable"),
            )
            for i, (api, _) in enumerate(FIELD_MAP)
        ]
    )
    return totals.select("elements", F.inline(per_field)).select(
        "field",
        "elements",
        "absent",
        "null_value",
        "unparseable",
        (F.col("elements") - F.col("absent") - F.col("null_value") - F.col("unparseable")).alias("usable"),
    )


# Reference SQL (DuckDB) over a view ``market_payloads``: the verdict of every
# page. The list is the 20 whitelisted API fields, sorted.
PAYLOAD_VALIDATION_SQL = """
WITH p AS (
  SELECT payload_id, body, json_valid(body) AS ok_json,
    CASE WHEN json_valid(body) THEN json_type(body::JSON) END AS t
  FROM market_payloads
),
k AS (
  SELECT payload_id, ok_json, t,
    CASE WHEN t = 'ARRAY' THEN json_array_length(body::JSON) END AS n,
    CASE WHEN t = 'ARRAY' THEN list_filter(
      ['ath', 'ath_change_percentage', 'atl', 'atl_change_percentage', 'circulating_supply',
       'current_price', 'high_24h', 'id', 'last_updated', 'low_24h', 'market_cap',
       'market_cap_rank', 'max_supply', 'name', 'price_change_percentage_24h_in_currency',
       'price_change_percentage_30d_in_currency', 'price_change_percentage_7d_in_currency',
       'symbol', 'total_supply', 'total_volume'],
      lambda f: NOT coalesce(list_bool_or(list_transform(
        CAST(json_extract(body::JSON, '$[*]') AS JSON[]),
        lambda e: json_type(e) = 'OBJECT' AND list_contains(json_keys(e), f))), false)) END AS missing
  FROM p
)
SELECT payload_id,
  (ok_json AND t = 'ARRAY' AND n > 0 AND len(missing) = 0) AS accepted,
  CASE WHEN NOT ok_json THEN 'not_json' WHEN t <> 'ARRAY' THEN 'not_array' WHEN n = 0 THEN 'empty'
       WHEN len(missing) > 0 THEN 'missing_field' ELSE 'ok' END AS reason,
  CASE WHEN ok_json AND t = 'ARRAY' AND n > 0 AND len(missing) > 0 THEN missing
       ELSE CAST([] AS VARCHAR[]) END AS missing_fields
FROM k
"""
