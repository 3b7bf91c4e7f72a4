"""Reports from new loads equal those of a full rebuild."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quotelake.operators.gold import market_overview
from quotelake.operators.quality import quality_report
from quotelake.plans import jobs, queries, reports
from tests.compare import assert_matches_sql, assert_same_rows, rows_of_spark


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_reports_match_reference_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_matches_sql(queries.reports_from_new_rows(spark, folder), folder, jobs.REPORTS_FROM_NEW_ROWS_SQL)


def check(lake, bronze):
    assert_same_rows(rows_of_spark(lake.quality_report.read()), rows_of_spark(quality_report(bronze)))
    assert_same_rows(rows_of_spark(lake.market_overview.read()), rows_of_spark(market_overview(lake.silver.read())))


def test_loads_count_once_whatever_stops_or_changes(spark, sf0001, monkeypatch):
    lake = queries.lake_with_silver(spark, sf0001, "reports")
    bronze = queries.bronze_of(spark, sf0001)
    early = bronze.where("landed_at < '2024-04-10'")
    reports.load_landed_days(early, lake)
    check(lake, early)
    with monkeypatch.context() as broken:
        broken.setattr(lake.quality_parts, "append", lambda rows: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            reports.load_landed_days(bronze, lake)
    assert reports.load_landed_days(bronze, lake) == 0
    check(lake, bronze)
    assert (reports.refresh_quality(lake), reports.refresh_overview(lake)) == (0, 0)
    # Rows already counted change: days are restated, and one is lost.
    lake.silver.compact()
    day = F.col("snapshot_date")
    lake.silver.replace_days(lake.silver.read().where((day == "2024-03-05") & (F.col("coin_id") < "d")), day.between("2024-03-05", "2024-03-06"))
    reports.refresh_overview(lake)
    check(lake, bronze)
