"""Landed API pages followed through the whole lake: Bronze, Silver, overview.

Each micro-batch of pages is normalised into Bronze, the days it touches are
loaded into Silver from committed Bronze, and the overview of those days is
replaced. The later steps read by day rather than from the batch, and every
step skips what is already there, so a batch repeated after a stop between any
two steps completes what is missing and adds nothing twice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotelake.functions import safe_date, safe_timestamp, utc_day
from quotelake.operators.gold import market_overview
from quotelake.operators.silver import first_arrived_rows
from quotelake.plans.jobs import ingest_pages
from quotelake.plans.lake import Lake
from quotelake.schemas import PAYLOADS
from quotelake.streaming.sources import read_stream, with_trigger


def refresh_from_pages(lake: Lake, pages: DataFrame) -> None:
    """Take one micro-batch of pages through the lake."""
    pages = pages.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ingest_pages(pages, lake)
        # At most one row per calendar day.
        found = pages.select(safe_date(utc_day(safe_timestamp("run_clock"))).alias("d")).distinct().collect()
    finally:
        pages.unpersist()
    days = sorted(r.d for r in found if r.d is not None)
    touched = F.col("dt").isin([d.isoformat() for d in days])
    if len(days) < len(found):
        # Rows without a day stop the Silver load, as they do in batch.
        touched = touched | F.col("dt").isNull()
    bronze = lake.bronze.read().where(touched)
    lake.silver.append(first_arrived_rows(bronze, lake.silver.read()))
    silver = lake.silver.read().where(F.col("snapshot_date").isin(days))
    lake.market_overview.replace_days(market_overview(silver))


def start_lake_refresh(
    spark: SparkSession,
    landing_path: str,
    lake: Lake,
    checkpoint_path: str,
    *,
    available_now: bool = True,
    interval: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    pages = read_stream(spark, landing_path, PAYLOADS, max_files)
    writer = pages.writeStream.foreachBatch(lambda batch, _epoch: refresh_from_pages(lake, batch)).option(
        "checkpointLocation", checkpoint_path
    )
    return with_trigger(writer, available_now, interval).start()
