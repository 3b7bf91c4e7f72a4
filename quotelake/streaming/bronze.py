"""Continuous ingestion of landed API pages into Bronze.

One streaming query reads the landing folder and hands each micro-batch of
pages to the batch ingest, which appends the rows of accepted pages to the
lake's Bronze (partitioned by ``dt``) and rejected pages to the quarantine,
skipping pages either table already holds. A micro-batch replayed after a
restart therefore adds nothing twice, and a write that stopped part-way is
never visible: each page lands exactly once. Progress lives in the query's
checkpoint; each page is parsed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quotelake.plans.jobs import ingest_pages
from quotelake.plans.lake import Lake
from quotelake.schemas import PAYLOADS
from quotelake.streaming.sources import read_stream, with_trigger


def ingest_batch(lake: Lake, pages: DataFrame) -> int:
    """Ingest one micro-batch of landed pages; returns rows appended."""
    return ingest_pages(pages, lake).rows_written


def start_bronze_ingest(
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
    writer = pages.writeStream.foreachBatch(lambda batch, _epoch: ingest_batch(lake, batch)).option(
        "checkpointLocation", checkpoint_path
    )
    return with_trigger(writer, available_now, interval).start()
