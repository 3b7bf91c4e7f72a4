"""Staged batch files: name check, day routing and publication.

A batch file is named ``coins_markets_<yyyyMMdd>T<HHmmss>Z.parquet`` and is
published under ``dt=<yyyy-MM-dd>`` taken from its name, not from its rows.
Uploading the same name again replaces the earlier copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from quotelake.functions.columns import BATCH_NAME
from quotelake.schemas import BRONZE, SNAPSHOT_COLUMNS

# A batch file as the extractor writes it: the 22 snapshot columns.
STAGED_BATCH = T.StructType([f for f in BRONZE.fields if f.name in SNAPSHOT_COLUMNS])


def route_file_names(files: DataFrame, name: str = "file_name") -> DataFrame:
    """Adds ``accepted`` and ``dt`` to a listing of staged files.

    The name must start with the batch pattern (case-sensitive, no trimming;
    anything may follow). ``dt`` is the eight digits as 'YYYY-MM-DD', not
    checked as a real date; NULL when the name is rejected.
    """
    c = F.col(name)
    accepted = F.coalesce(c.rlike(BATCH_NAME), F.lit(False))
    digits = F.regexp_extract(c, BATCH_NAME, 1)
    dt = F.concat_ws("-", F.substring(digits, 1, 4), F.substring(digits, 5, 2), F.substring(digits, 7, 2))
    return files.withColumn("accepted", accepted).withColumn("dt", F.when(F.col("accepted"), dt))


def published_files(uploads: DataFrame) -> DataFrame:
    """The files that accepted uploads leave in the lake: one per name, the
    copy with the latest upload, and how many uploads the name had.

    Grouping by name combines map-side, so a name uploaded many times does not
    weigh on one task.
    """
    return uploads.groupBy("file_name").agg(
        F.min("dt").alias("dt"),
        F.max("landed_at").alias("landed_at"),
        F.max_by("byte_size", "landed_at").alias("byte_size"),
        F.count(F.lit(1)).alias("uploads"),
    )


def staged_uploads(spark: SparkSession, staging_path: str) -> DataFrame:
    """The files of a staging folder as uploads: name, change time and content."""
    files = spark.read.format("binaryFile").load(staging_path)
    return files.select(
        F.xxhash64("path", "modificationTime", "length").alias("upload_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("modificationTime").alias("uploaded_at"),
        "content",
    )


def last_uploads(uploads: DataFrame) -> DataFrame:
    """``upload_id`` of each accepted name's last upload: the latest, and of several at
    one time the one with the greatest id."""
    last = uploads.where("accepted").groupBy("file_name").agg(F.max(F.struct("uploaded_at", "upload_id")).alias("last"))
    return last.select("last.upload_id")


def opened_batches(uploads: DataFrame) -> DataFrame:
    """Rows of uploaded batch files (``upload_id``, ``file_name``, ``uploaded_at``, ``dt``,
    ``content``), shaped as Bronze with their ``upload_id``. Each file is read whole in
    one task, and its rows are not shuffled."""
    schema = T.StructType([*BRONZE.fields, T.StructField("upload_id", T.LongType())])
    types, rows_types = to_arrow_schema(schema), to_arrow_schema(STAGED_BATCH)
    stamps = {"dt": "dt", "source_file": "file_name", "landed_at": "uploaded_at", "upload_id": "upload_id"}

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, content in enumerate(batch["content"]):
                rows = pq.read_table(pa.BufferReader(content.as_buffer())).select(rows_types.names).cast(rows_types)
                for column, source in stamps.items():
                    rows = rows.append_column(column, pa.repeat(batch[source][k], len(rows)))
                yield from rows.select(types.names).to_batches()

    return uploads.select("upload_id", "file_name", "uploaded_at", "dt", "content").mapInArrow(opened, schema)


# Reference SQL (DuckDB) over a view ``landing_files``; tests compare
# :func:`route_file_names` with it.
FILE_NAME_ROUTING_SQL = r"""
SELECT file_id, file_name,
  coalesce(regexp_matches(file_name, '^coins_markets_\d{8}T\d{6}Z\.parquet'), false) AS accepted,
  CASE WHEN regexp_matches(file_name, '^coins_markets_\d{8}T\d{6}Z\.parquet')
       THEN substr(file_name, 15, 4) || '-' || substr(file_name, 19, 2) || '-' || substr(file_name, 21, 2)
  END AS dt
FROM landing_files
"""

# The published catalog: one row per accepted name, its latest upload.
BRONZE_PUBLISH_SQL = r"""
WITH r AS (
  SELECT file_name, landed_at, byte_size,
    substr(file_name, 15, 4) || '-' || substr(file_name, 19, 2) || '-' || substr(file_name, 21, 2) AS dt
  FROM landing_files
  WHERE regexp_matches(file_name, '^coins_markets_\d{8}T\d{6}Z\.parquet')
)
SELECT file_name, min(dt) AS dt, max(landed_at) AS landed_at,
  arg_max(byte_size, landed_at) AS byte_size, CAST(COUNT(*) AS BIGINT) AS uploads
FROM r GROUP BY file_name
"""
