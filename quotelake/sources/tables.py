"""Readers for the lake's tables, each with its explicit schema.

Bronze may be a flat Parquet file carrying ``dt`` as a column or a folder
partitioned by ``dt=YYYY-MM-DD``; both read the same way. Columns always come
back in table order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quotelake.schemas import BRONZE, LANDING_FILES, PAYLOADS, SILVER


def table_path(folder: str, name: str) -> str:
    """Path of a table stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_bronze(spark: SparkSession, *paths: str) -> DataFrame:
    """All Bronze rows under one or more roots, as one DataFrame."""
    if not paths:
        raise ValueError("at least one Bronze path is needed")
    frames = [read_table(spark, p, BRONZE) for p in paths]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, SILVER)


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, PAYLOADS)


def read_landing_files(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, LANDING_FILES)
