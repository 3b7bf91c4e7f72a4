"""Keep Silver current from a stream of Bronze files.

Each micro-batch is loaded with the incremental rules (latest valid row per
key within the batch, only keys Silver lacks). Silver's load log makes the
effect exactly-once: a batch replayed after a restart finds its keys already
stored and appends nothing, and files of a load that did not reach the log
are never read.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quotelake.operators.silver import new_silver_rows
from quotelake.plans.lake import LoggedTable
from quotelake.schemas import BRONZE
from quotelake.streaming.sources import read_stream, with_trigger


def load_batch(silver: LoggedTable, batch: DataFrame) -> int:
    """Load one micro-batch of Bronze rows into Silver; returns rows appended."""
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return silver.append(new_silver_rows(batch, silver.read())).rows
    finally:
        batch.unpersist()


def start_silver_ingest(
    spark: SparkSession,
    bronze_landing_path: str,
    silver: LoggedTable,
    checkpoint_path: str,
    *,
    available_now: bool = True,
    interval: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    stream = read_stream(spark, bronze_landing_path, BRONZE, max_files)
    writer = (
        stream.writeStream.foreachBatch(lambda batch, _epoch: load_batch(silver, batch))
        .option("checkpointLocation", checkpoint_path)
    )
    return with_trigger(writer, available_now, interval).start()
