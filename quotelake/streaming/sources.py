"""Streaming reads of landed files and the shared trigger settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from quotelake.session import use_utc


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """Parquet files landing in ``path``, oldest first, as a stream."""
    use_utc(spark)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def with_trigger(writer: DataStreamWriter, available_now: bool, interval: str | None) -> DataStreamWriter:
    """Process what has landed and stop (``available_now``), or run on a
    processing-time interval."""
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer
