"""Daily quality report and market overview kept current from streams.

Both are streaming aggregations by day in update mode: Spark keeps each day's
partial aggregates in the checkpointed state store and, per micro-batch,
emits only the days that changed. The quality report's exact distinct-id
count comes from a second stream that deduplicates (day, id) pairs in state
and counts them per day. Those rows replace the same days of the stored table
without touching other days. A batch replayed after a restart emits the same
values, so the result is unchanged. No watermark: late rows for any old day are
accepted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quotelake.functions import nan_to_null, safe_date
from quotelake.operators.gold import finish_overview, overview_partials
from quotelake.plans.lake import DayTable
from quotelake.schemas import BRONZE, MARKET_OVERVIEW, QUALITY_REPORT, SILVER
from quotelake.streaming.sources import read_stream, with_trigger


# Per-day partial reports the quality streams keep.
QUALITY_ROWS = T.StructType(
    [
        T.StructField("snapshot_date", T.DateType(), True),
        T.StructField("rows_loaded", T.LongType(), True),
        T.StructField("null_price_count", T.LongType(), True),
        T.StructField("min_price", T.DoubleType(), True),
        T.StructField("max_price", T.DoubleType(), True),
    ]
)
QUALITY_IDS = T.StructType(
    [
        T.StructField("snapshot_date", T.DateType(), True),
        T.StructField("distinct_ids", T.LongType(), True),
    ]
)


class StreamedQualityReport:
    """The quality report kept by two streams, stored as two per-day tables
    under one root: row counts and price range, and distinct ids."""

    def __init__(self, spark: SparkSession, root: str):
        self.rows = DayTable(spark, f"{root}/rows", QUALITY_ROWS)
        self.ids = DayTable(spark, f"{root}/ids", QUALITY_IDS)

    def read(self) -> DataFrame:
        """The report as of the last committed micro-batches."""
        ids = self.ids.read().withColumnRenamed("snapshot_date", "_day")
        joined = self.rows.read().join(ids, F.col("snapshot_date").eqNullSafe(F.col("_day")), "left")
        return joined.select(
            "snapshot_date",
            "rows_loaded",
            "null_price_count",
            (F.col("rows_loaded") - F.coalesce("distinct_ids", F.lit(0))).cast("long").alias("duplicates_detected"),
            "min_price",
            "max_price",
        ).select(*QUALITY_REPORT.names)


def _typed_days(bronze: DataFrame) -> DataFrame:
    price = nan_to_null("current_price")
    return bronze.select(safe_date("snapshot_date").alias("snapshot_date"), "coin_id", price.alias("price"))


def quality_row_counts(bronze: DataFrame) -> DataFrame:
    """Per-day running row counts and price range."""
    return (
        _typed_days(bronze)
        .groupBy("snapshot_date")
        .agg(
            F.count(F.lit(1)).alias("rows_loaded"),
            F.count_if(F.col("price").isNull() | (F.col("price") <= 0)).alias("null_price_count"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .select(*QUALITY_ROWS.names)
    )


def quality_distinct_ids(bronze: DataFrame) -> DataFrame:
    """Per-day running count of distinct non-NULL ids: each (day, id) pair is
    kept once in the state store, which is spread over the shuffle
    partitions, so no day's ids gather in one place."""
    pairs = _typed_days(bronze).where(F.col("coin_id").isNotNull()).select("snapshot_date", "coin_id")
    return (
        pairs.dropDuplicates(["snapshot_date", "coin_id"])
        .groupBy("snapshot_date")
        .agg(F.count(F.lit(1)).alias("distinct_ids"))
    )


def start_quality_report(
    spark: SparkSession,
    bronze_landing_path: str,
    report: StreamedQualityReport,
    checkpoint_path: str,
    *,
    available_now: bool = True,
    interval: str | None = None,
    max_files: int | None = None,
) -> list[StreamingQuery]:
    """Start the two streams that keep the quality report; returns both."""
    started = []
    for name, build, table in (
        ("rows", quality_row_counts, report.rows),
        ("ids", quality_distinct_ids, report.ids),
    ):
        stream = read_stream(spark, bronze_landing_path, BRONZE, max_files)
        writer = (
            build(stream)
            .writeStream.outputMode("update")
            .foreachBatch(lambda changed, _epoch, table=table: table.replace_days(changed))
            .option("checkpointLocation", f"{checkpoint_path}/{name}")
        )
        started.append(with_trigger(writer, available_now, interval).start())
    return started


def start_market_overview(
    spark: SparkSession,
    silver_landing_path: str,
    overview: DayTable,
    checkpoint_path: str,
    *,
    available_now: bool = True,
    interval: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    stream = read_stream(spark, silver_landing_path, SILVER, max_files)
    partials = stream.groupBy("snapshot_date").agg(*overview_partials(stream))
    writer = (
        partials.writeStream.outputMode("update")
        .foreachBatch(
            lambda changed, _epoch: overview.replace_days(finish_overview(changed).select(*MARKET_OVERVIEW.names))
        )
        .option("checkpointLocation", checkpoint_path)
    )
    return with_trigger(writer, available_now, interval).start()
