"""Session settings and the shared work folder.

Jobs that write keep their tables under a lake root. When a caller does not
name one, a fresh folder is taken under the cluster's shared checkpoint
folder (``spark.checkpoint.dir``), never under a machine-local temp folder.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: run clocks and days are UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A local
    session without one uses a folder beside its tables, in the warehouse; on
    a cluster that may be a folder of one machine, so the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("Set spark.checkpoint.dir to a folder that all executors reach")
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of a job under the shared folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{checkpoint_root(spark)}/quotelake-runs/{name}-{stamp}-{uuid.uuid4().hex[:10]}"


def new_load_id() -> str:
    """Sortable, unique id of one write: microsecond clock then a random tail."""
    return f"{time.time_ns() // 1000:017d}-{uuid.uuid4().hex[:8]}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a fresh shared folder and read back.

    Later steps then start from files that outlive any executor instead of
    computing ``df`` again. The files stay until the folder is cleaned up,
    since the returned DataFrame reads them whenever it is used.
    """
    folder = new_run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
