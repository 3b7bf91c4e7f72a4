"""Lake storage: where each table lives and how it is written.

Tables come in two kinds. Gold tables and daily reports can always be computed
again; they are *day tables*: plain Parquet partitioned by day, whose days Spark
replaces by dynamic partition overwrite. A refresh changes the files of its own days
only, and a day left without rows is emptied.

Bronze and Silver are *logged tables*, since an interrupted load must leave nothing
behind and a rebuild must switch readers in one step. Each row carries the id of the
load that wrote it, and a small Parquet log, ``<table>/_loads``, lists completed loads;
rows of others are not read. So

* a write that stops part-way leaves no trace readers can see, and simply runs
  again under a new id;
* an append (the insert-only Silver load) never touches stored rows;
* a replace (a Silver rebuild, a compaction) writes a folder of its own,
  ``<table>/data/generation=<id>``, and readers move to it when it is logged;
* an existing Parquet table can be adopted in place as the first generation,
  so starting a lake from an existing table copies nothing.

Silver is partitioned by ``snapshot_date`` and sorted by ``coin_id`` inside each day,
Bronze by ``dt``.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.schemas import (
    BATCH_UPLOADS,
    COIN_PERFORMANCE,
    HOURLY_CANDLES,
    LAKE_BRONZE,
    MARKET_OVERVIEW,
    OVERVIEW_PARTS,
    PRICE_ALERTS,
    QUALITY_PARTS,
    QUALITY_REPORT,
    REJECTED_PAGES,
    REJECTED_ROWS,
    SEEN_COINS,
    SILVER,
    UPLOADS,
    WEEKLY_PERFORMANCE,
)
from quotelake.session import new_load_id, saved, use_utc

LOAD_LOG = T.StructType(
    [
        T.StructField("load_id", T.StringType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("rows", T.LongType(), False),
        T.StructField("committed_at", T.TimestampType(), False),
        T.StructField("location", T.StringType(), True),
    ]
)
LOAD_ID = T.StructField("load_id", T.StringType(), True)


def write_counted(df: DataFrame, write) -> int:
    """Run ``write(df)`` and return how many rows it wrote, measured during the
    write itself (no second pass)."""
    obs = Observation()
    write(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return int(obs.get.get("rows", 0) or 0)


def _stored(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_if_there(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame:
    """A Parquet table, or no rows where nothing was written yet."""
    found = _stored(spark, schema, path)
    return spark.createDataFrame([], schema) if found is None else found


def overwrite_days(rows: DataFrame, path: str, day: str, load_id: str, scope: Column | None) -> int:
    """Put ``rows`` in place of the stored rows of their days, and empty the other
    days for which ``scope`` holds; returns rows written.

    ``rows`` carry ``load_id``, which tells afterwards what days of the scope still have
    older rows. Files of all other days stay as they are.
    """
    first = _stored(rows.sparkSession, rows.schema, path) is None
    written = write_counted(
        rows,
        lambda d: d.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(day).parquet(path),
    )
    if scope is not None and not first:
        spark, schema = rows.sparkSession, rows.schema
        older = read_if_there(spark, schema, path).where(scope & (F.col("load_id") != load_id))
        # At most one row per calendar day.
        for (emptied,) in older.select(F.col(day).cast("string")).distinct().collect():
            none = spark.createDataFrame([], T.StructType([f for f in schema if f.name != day]))
            none.write.mode("overwrite").parquet(f"{path}/{day}={emptied or '__HIVE_DEFAULT_PARTITION__'}")
    return written


@dataclass(frozen=True)
class LoadResult:
    load_id: str
    rows: int


class DayTable:
    """A table of one or more rows a day, replaced by days (module docstring)."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, sort_by: Sequence[str] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.columns = tuple(schema.names)
        self.sort_by = tuple(sort_by)

    def exists(self) -> bool:
        return not self.read().isEmpty()

    def read(self) -> DataFrame:
        """The table as of now (a fresh listing on every call)."""
        return read_if_there(self.spark, self.schema, self.root).select(*self.columns)

    def replace(self, rows: DataFrame) -> LoadResult:
        """Put ``rows`` in place of the whole table."""
        return self.replace_days(rows, F.lit(True))

    def replace_days(self, rows: DataFrame, scope: Column | None = None) -> LoadResult:
        """Put ``rows`` in place of their days, and of all days for which ``scope``, a
        condition on ``snapshot_date``, holds."""
        load_id = new_load_id()
        out = rows.select(*self.columns, F.lit(load_id).alias("load_id"))
        if self.sort_by:
            # Adaptive execution splits a large day and merges small ones.
            out = out.hint("rebalance", "snapshot_date").sortWithinPartitions("snapshot_date", *self.sort_by)
        else:
            # Tiny files, one a day: all cores share in writing them.
            out = out.repartition(self.spark.sparkContext.defaultParallelism, "snapshot_date")
        return LoadResult(load_id, overwrite_days(out, self.root, "snapshot_date", load_id, scope))


class LoggedTable:
    """A table whose loads become visible when they are logged (module docstring)."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: T.StructType,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.columns = tuple(schema.names)
        self.partition_by = partition_by
        self.sort_by = tuple(sort_by)
        self.log_path = f"{self.root}/_loads"
        self._file_schema = T.StructType([*schema.fields, LOAD_ID])

    # ------------------------------------------------------------ reading

    def log(self) -> list[T.Row]:
        """Committed loads, oldest first: one small record each."""
        return sorted(read_if_there(self.spark, LOAD_LOG, self.log_path).collect(), key=lambda r: r.load_id)

    def live_loads(self) -> list[T.Row]:
        """Loads readers see: from the latest ``replace`` onwards."""
        loads = self.log()
        start = 0
        for i, r in enumerate(loads):
            if r.kind == "replace":
                start = i
        return loads[start:]

    def exists(self) -> bool:
        return bool(self.log())

    def _generation(self, loads: list[T.Row]) -> str:
        """Folder that holds the files of these live loads."""
        first = loads[0].load_id if loads and loads[0].kind == "replace" else "first"
        return f"{self.root}/data/generation={first}"

    def read(self) -> DataFrame:
        """The table as of now (a fresh listing on every call)."""
        return self._rows_of(self.live_loads())

    def read_load(self, load_id: str) -> DataFrame:
        """Rows one committed load put in the table, if it is still live."""
        return self.read_loads([load_id]).select(*self.columns)

    def read_loads(self, load_ids: Sequence[str]) -> DataFrame:
        """Rows of several live loads, with their ``load_id``."""
        return self._rows_of(self.live_loads(), set(load_ids), [*self.columns, "load_id"])

    def _rows_of(self, live: list[T.Row], only: set[str] | None = None, columns: Sequence[str] = ()) -> DataFrame:
        columns = columns or self.columns
        wanted = [r for r in live if only is None or r.load_id in only]
        own = [r.load_id for r in wanted if not r.location]
        frames = [
            self.spark.read.schema(self.schema).parquet(r.location).withColumn("load_id", F.lit(r.load_id))
            for r in wanted
            if r.location
        ]
        if own:
            # Each file holds the rows of one load or of loads logged together.
            files = read_if_there(self.spark, self._file_schema, self._generation(live))
            frames.append(files.where(F.col("load_id").isin(own)))
        out = frames[0].select(*columns) if frames else self.spark.createDataFrame([], self._file_schema).select(*columns)
        for f in frames[1:]:
            out = out.unionByName(f.select(*columns))
        return out

    def adopt(self, path: str) -> LoadResult:
        """Make an existing Parquet table at ``path`` the table's content, in
        place; later appends add to it and it is never modified."""
        load_id = new_load_id()
        rows = self.spark.read.schema(self.schema).parquet(path).count()
        self.commit_many([(load_id, "replace", rows)], location=path)
        return LoadResult(load_id, rows)

    # ------------------------------------------------------------ writing

    def _layout(self, rows: DataFrame, load_id: Column) -> DataFrame:
        out = rows.select(*self.columns, load_id.alias("load_id"))
        if self.partition_by:
            # Adaptive execution splits a large day and merges small ones.
            out = out.hint("rebalance", self.partition_by)
        order = ([self.partition_by] if self.partition_by else []) + list(self.sort_by)
        return out.sortWithinPartitions(*order) if order else out

    def _add_files(self, rows: DataFrame, folder: str) -> int:
        parts = [self.partition_by] if self.partition_by else []
        return write_counted(rows, lambda d: d.write.mode("append").partitionBy(*parts).parquet(folder))

    def write_files(self, rows: DataFrame, load_id: str) -> int:
        """Write rows under ``load_id`` without committing them; returns the count."""
        return self._add_files(self._layout(rows, F.lit(load_id)), self._generation(self.live_loads()))

    def commit_many(self, records: list[tuple[str, str, int]], location: str | None = None) -> None:
        """Log one or more loads with a single file, so they become visible
        together."""
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        log = self.spark.createDataFrame([(i, k, int(n), now, location) for i, k, n in records], LOAD_LOG)
        if len(records) > 1:
            # Several records must land in one file to become visible together.
            log = log.coalesce(1)
        log.write.mode("append").parquet(self.log_path)

    def commit(self, load_id: str, kind: str, rows: int) -> None:
        self.commit_many([(load_id, kind, rows)])

    def append(self, rows: DataFrame, load_id: str | None = None) -> LoadResult:
        load_id = load_id or new_load_id()
        n = self.write_files(rows, load_id)
        self.commit(load_id, "append", n)
        return LoadResult(load_id, n)

    def named(self) -> set[str]:
        """Names of all loads ever logged that were given one."""
        return {r.load_id.rpartition("/")[0] for r in self.log()} - {""}

    def append_once(self, rows: DataFrame, name: str) -> LoadResult:
        """Append rows unless a load of this name was logged already."""
        load_id = f"{name}/{new_load_id()}"
        return LoadResult(load_id, 0) if name in self.named() else self.append(rows, load_id)

    def replace(self, rows: DataFrame) -> LoadResult:
        load_id = new_load_id()
        n = self._add_files(self._layout(rows, F.lit(load_id)), f"{self.root}/data/generation={load_id}")
        self.commit(load_id, "replace", n)
        return LoadResult(load_id, n)

    def replace_days(self, rows: DataFrame, scope: Column) -> LoadResult:
        """Put ``rows`` in place of all rows whose day fulfils ``scope``; files of other
        days are not touched.

        ``rows`` may come from this table: they are saved before it changes. An adopted
        table is never modified, so its days cannot be replaced before a compaction.
        """
        live = self.live_loads()
        if any(r.location for r in live):
            raise ValueError(f"{self.root} starts from a table kept elsewhere; compact it before replacing days")
        load_id = new_load_id()
        ready = saved(rows.select(*self.columns), "replaced-days")
        # Logged first: until the files are swapped, the id stands for no rows.
        self.commit(load_id, "days" if live else "append", ready.count())
        out = self._layout(ready, F.lit(load_id))
        return LoadResult(load_id, overwrite_days(out, self._generation(live), self.partition_by, load_id, scope))

    def compact(self) -> LoadResult:
        """Rewrite the current content as one new generation (fewer, larger
        files); readers switch in one step."""
        return self.replace(self.read())

    def append_many(self, rows: DataFrame, group: str, order: list[str], named: bool = False) -> list[LoadResult]:
        """Append rows as one load per value of ``group`` (as text), logged
        in ``order``. One job writes the files of all of them and one log file
        commits them, so either all become visible or none. ``named`` loads have
        their value as name."""
        ids = {value: f"{value}/{new_load_id()}" if named else new_load_id() for value in order}
        if not ids:
            return []
        pairs = [x for value, load_id in ids.items() for x in (F.lit(value), F.lit(load_id))]
        folder = self._generation(self.live_loads())
        self._add_files(self._layout(rows, F.create_map(*pairs)[F.col(group).cast("string")]), folder)
        written = read_if_there(self.spark, self._file_schema, folder).where(F.col("load_id").isin(list(ids.values())))
        counts = {r.load_id: r["count"] for r in written.groupBy("load_id").count().collect()}
        results = [LoadResult(ids[v], int(counts.get(ids[v], 0))) for v in order]
        self.commit_many([(r.load_id, "append", r.rows) for r in results])
        return results


@dataclass(frozen=True)
class TableSpec:
    """Schema and layout of a logged table."""

    schema: T.StructType
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()

    def open(self, spark: SparkSession, root: str) -> LoggedTable:
        return LoggedTable(spark, root, self.schema, self.partition_by, self.sort_by)


# Bronze rows written by this lake's jobs (ingested pages, published batch
# files), partitioned by the lake day.
BRONZE_TABLE = TableSpec(LAKE_BRONZE, "dt", ("source_file", "coin_id"))
# Pages rejected by validation, kept whole.
REJECTED_PAGES_TABLE = TableSpec(REJECTED_PAGES, None, ("payload_id",))
# Bronze rows the validity rule discards, with the reason.
REJECTED_ROWS_TABLE = TableSpec(REJECTED_ROWS, None, ("source_file",))
# Uploads of batch files, every one of them, by the lake day in the name.
UPLOADS_TABLE = TableSpec(UPLOADS, "dt", ("file_name",))
BATCH_UPLOADS_TABLE = TableSpec(BATCH_UPLOADS, None, ("file_name",))
# What each load adds to the daily reports, and the coins seen so far each day.
QUALITY_PARTS_TABLE = TableSpec(QUALITY_PARTS, None, ("snapshot_date",))
OVERVIEW_PARTS_TABLE = TableSpec(OVERVIEW_PARTS, None, ("snapshot_date",))
SEEN_COINS_TABLE = TableSpec(SEEN_COINS, "snapshot_date")
PRICE_ALERTS_TABLE = TableSpec(PRICE_ALERTS, None, ("coin_id", "extracted_at"))
# Silver: one row per coin and day, partitioned by day, sorted by coin.
SILVER_TABLE = TableSpec(SILVER, "snapshot_date", ("coin_id",))
WEEKLY_PERFORMANCE_TABLE = TableSpec(WEEKLY_PERFORMANCE, None, ("week_start", "coin_id"))
HOURLY_CANDLES_TABLE = TableSpec(HOURLY_CANDLES, None, ("coin_id", "hour_start"))


class Lake:
    """Every table of one lake, under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        use_utc(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self.bronze = BRONZE_TABLE.open(spark, f"{self.root}/bronze")
        self.silver = SILVER_TABLE.open(spark, f"{self.root}/silver")
        self.quality_report = DayTable(spark, f"{self.root}/silver_quality_report", QUALITY_REPORT)
        self.market_overview = DayTable(spark, f"{self.root}/gold/market_overview", MARKET_OVERVIEW)
        self.coin_performance = DayTable(spark, f"{self.root}/gold/coin_performance", COIN_PERFORMANCE, ["coin_id"])
        self.rejected_rows = REJECTED_ROWS_TABLE.open(spark, f"{self.root}/quarantine/bronze_rejected_rows")
        self.rejected_pages = REJECTED_PAGES_TABLE.open(spark, f"{self.root}/quarantine/payload_pages")
        self.uploads = UPLOADS_TABLE.open(spark, f"{self.root}/published_files")
        self.batch_uploads = BATCH_UPLOADS_TABLE.open(spark, f"{self.root}/batch_uploads")
        self.quality_parts = QUALITY_PARTS_TABLE.open(spark, f"{self.root}/parts/quality")
        self.overview_parts = OVERVIEW_PARTS_TABLE.open(spark, f"{self.root}/parts/overview")
        self.seen_coins = SEEN_COINS_TABLE.open(spark, f"{self.root}/parts/seen_coins")
        self.price_alerts = PRICE_ALERTS_TABLE.open(spark, f"{self.root}/gold/price_alerts")
        self.hourly_candles = HOURLY_CANDLES_TABLE.open(spark, f"{self.root}/gold/hourly_candles")
        self.weekly_performance = WEEKLY_PERFORMANCE_TABLE.open(spark, f"{self.root}/gold/weekly_performance")


def bronze_rows(ingested: DataFrame, landed_at=None) -> DataFrame:
    """Normalised payload rows shaped as Bronze: day partition from the
    snapshot day, the batch file as source file, landing time now, and the
    source page id kept for lineage."""
    landed = landed_at if landed_at is not None else F.current_timestamp()
    return (
        ingested.withColumn("dt", F.col("snapshot_date"))
        .withColumn("source_file", F.col("batch_file"))
        .withColumn("landed_at", landed)
        .withColumn("upload_id", F.lit(None).cast("long"))
        .select(*LAKE_BRONZE.names)
    )
