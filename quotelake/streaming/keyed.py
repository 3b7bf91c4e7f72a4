"""Streams that remember something about each key, in Spark's keyed state.

* Silver at low latency: the coin-days already loaded are kept as state, so a small
  batch appends its new ones without looking at stored Silver.
* Price alerts: each coin's last reference price is kept, and a row that moved far
  enough from it raises an alert.

State is checkpointed with the stream's progress, in RocksDB, so it may outgrow memory.
A batch repeated after a stop finds the state as it was and gives the same rows; the
table they go to takes each batch once.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from operator import attrgetter

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from quotelake.operators.silver import TIE_ORDER, guard_keys, staged_rows
from quotelake.plans.lake import LoggedTable
from quotelake.schemas import BRONZE, KEY, SILVER
from quotelake.session import new_load_id
from quotelake.streaming.sources import read_stream, with_trigger

ADAPTIVE = "spark.sql.adaptive.enabled"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def _state_in_rocksdb(spark: SparkSession) -> Iterator[None]:
    """Keyed state needs this store; a stream keeps the setting it started with."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def _with_numbers(schema: T.StructType) -> T.StructType:
    """Timestamps as microseconds: exact in Python, whatever its time zone."""
    return T.StructType([T.StructField(f.name, T.LongType() if f.dataType == T.TimestampType() else f.dataType) for f in schema])


def _as_numbers(rows: DataFrame) -> DataFrame:
    times = [f.name for f in rows.schema if f.dataType == T.TimestampType()]
    return rows.withColumns({c: F.unix_micros(c) for c in times})


def _as_table(rows: DataFrame, schema: T.StructType) -> DataFrame:
    times = [f.name for f in schema if f.dataType == T.TimestampType()]
    return rows.withColumns({c: F.timestamp_micros(c) for c in times}).select(*schema.names)


@contextmanager
def _adaptive(spark: SparkSession) -> Iterator[None]:
    """Streams with state plan without adaptive execution, and a table's layout needs it:
    otherwise each task writes a file into every day."""
    before = spark.conf.get(ADAPTIVE)
    spark.conf.set(ADAPTIVE, "true")
    try:
        yield
    finally:
        spark.conf.set(ADAPTIVE, before)


def _started(
    rows: DataFrame, mode: str, table: LoggedTable, checkpoint_path: str, name: str, available_now: bool, interval: str | None
) -> StreamingQuery:
    def take(batch: DataFrame, epoch: int) -> None:
        with _adaptive(batch.sparkSession):
            table.append_once(batch, f"{name}-{epoch:09d}")

    writer = rows.writeStream.outputMode(mode).foreachBatch(take).option("checkpointLocation", checkpoint_path)
    return with_trigger(writer, available_now, interval).start()


STORED_KEYS = T.StructType([f for f in SILVER if f.name in KEY])


def _keys_at_start(silver: LoggedTable, checkpoint_path: str) -> str:
    """Folder with the keys Silver had when the stream first started."""
    keys = LoggedTable(silver.spark, f"{checkpoint_path}/stored_keys", STORED_KEYS)
    if not keys.exists():
        # Logged once complete: a start that stopped part-way writes another folder.
        folder = f"{keys.root}/{new_load_id()}"
        silver.read().select(*KEY).write.parquet(folder)
        keys.adopt(folder)
    return keys.log()[-1].location


def start_keyed_silver(
    spark: SparkSession,
    bronze_landing_path: str,
    silver: LoggedTable,
    checkpoint_path: str,
    *,
    name: str = "keyed-silver",
    available_now: bool = True,
    interval: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Keep Silver current by the incremental rules, with its keys as state.

    Stored Silver is read when the stream first starts; from then on this stream must be
    the only writer. ``name`` tells its loads from those of other streams. Besides the
    keys, the state holds one row of each coin-day that came with the stream.
    """
    valid = guard_keys(staged_rows(read_stream(spark, bronze_landing_path, BRONZE, max_files)))
    # In a stream this is the time of the batch, the same when the batch is repeated.
    arrived = valid.select(*KEY, F.current_timestamp().alias("batch"), F.struct(*TIE_ORDER).alias("row"))
    # The first batch takes all stored keys, as if they had come long before it.
    stored = read_stream(spark, _keys_at_start(silver, checkpoint_path), STORED_KEYS).select(
        *KEY, F.timestamp_seconds(F.lit(0)).alias("batch"), F.lit(None).cast(arrived.schema["row"].dataType).alias("row")
    )
    # As in batch, the newest row is the greatest: nulls are lowest, ties go by the other columns.
    seen = arrived.unionByName(stored).groupBy(*KEY).agg(F.min("batch").alias("first"), F.max("batch").alias("last"), F.max("row").alias("row"))
    # A coin-day is new while all its rows came with one batch.
    fresh = seen.where("first = last AND row IS NOT NULL").select(*KEY, "row.*")
    with _state_in_rocksdb(spark):
        return _started(fresh, "update", silver, checkpoint_path, name, available_now, interval)


class _Alerts(StatefulProcessor):
    """Rows whose price moved by a share of the coin's reference price."""

    def __init__(self, threshold_pct: float):
        self.threshold_pct = threshold_pct

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.reference = handle.getValueState("reference", "taken long, at long, price double")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        # A coin's rows of one batch are sorted in memory; ``max_files`` bounds them.
        taken, at, price = self.reference.get() or (None, None, None)
        for row in sorted(rows, key=attrgetter("landed_at", "extracted_at", "current_price")):
            if taken is not None and row.extracted_at <= taken:
                continue
            taken = row.extracted_at
            if price is not None:
                change = (row.current_price / price - 1) * 100
                if abs(change) < self.threshold_pct:
                    continue
                alert = {"extracted_at": taken, "current_price": row.current_price, "reference_at": at, "reference_price": price}
                yield Row(coin_id=row.coin_id, **alert, change_pct=change)
            at, price = taken, row.current_price
        if taken is not None:
            self.reference.update((taken, at, price))


def start_price_alerts(
    spark: SparkSession,
    bronze_landing_path: str,
    alerts: LoggedTable,
    checkpoint_path: str,
    *,
    threshold_pct: float = 10.0,
    name: str = "price-alerts",
    available_now: bool = True,
    interval: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Raise an alert whenever a coin's price moved by ``threshold_pct`` since its last one.

    A coin's first valid row is its reference, then each row that raised an alert. Rows
    count in order of landing, extraction and price; one extracted no later than the
    last one taken is skipped. Files must arrive in landing order, with rows that landed
    at one time in one batch.
    """
    bronze = read_stream(spark, bronze_landing_path, BRONZE, max_files)
    rows = staged_rows(bronze, "landed_at").where("extracted_at IS NOT NULL AND landed_at IS NOT NULL")
    rows = _as_numbers(rows.select("coin_id", "landed_at", "extracted_at", "current_price"))
    with _state_in_rocksdb(spark):
        raised = rows.groupBy("coin_id").transformWithState(_Alerts(threshold_pct), _with_numbers(alerts.schema), "Append", "None")
        return _started(_as_table(raised, alerts.schema), "append", alerts, checkpoint_path, name, available_now, interval)
