"""Mixing sources to target weights, by histograms of hash thresholds.

Every document draws a fixed number from a hash. A source short of its target
is repeated whole as often as fits; what is left of its budget goes to the
documents that drew less than the source's threshold. The threshold comes
from a histogram of sizes by source and bucket of draws: the buckets below the
budget are taken, and only the boundary bucket is divided again, until a
bucket is a single draw. No documents are sorted, only histograms of at most
``BUCKETS`` rows per source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.session import saved

WORD = r"[^\x20\x09-\x0D]+"
LEVELS, BUCKET_BITS = 4, 12
BUCKETS = 1 << BUCKET_BITS


def word_count(text: str | Column) -> Column:
    """Words in a text column; null has none."""
    return F.coalesce(F.regexp_count(F.col(text) if isinstance(text, str) else text, F.lit(WORD)), F.lit(0))


def source_targets(sizes: DataFrame, weights: Sequence[int], max_repeats: int) -> DataFrame:
    """Target of each row of (source, source_size); adds ``target``.

    Sources in code-point order, null last, weigh ``weights`` in turn. They
    share the total by weight, no target above ``max_repeats`` times the
    source's size; what a source cannot take is shared out again by weight. In
    the end all sources below their ceiling have one common share per weight:
    the ceilings are passed in the order in which a growing share reaches them.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    turn = ((F.row_number().over(ordered) - 1) % len(weights)).cast("int")
    ceiling = F.col("source_size").cast("double") * max_repeats
    rising = Window.orderBy("reached", F.col("source").asc_nulls_last())
    reached = rising.rowsBetween(Window.unboundedPreceding, -1)
    open_ones = rising.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everyone = Window.partitionBy()
    total = F.sum("source_size").over(everyone)
    return (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
        .withColumn("ceiling", ceiling)
        .withColumn("reached", F.col("ceiling") / F.col("weight"))
        .withColumn("share", (total - F.coalesce(F.sum("ceiling").over(reached), F.lit(0.0))) / F.sum("weight").over(open_ones))
        # The first share that the source itself and all after it can take.
        .withColumn("share", F.min(F.when(F.col("share") <= F.col("reached"), F.struct("reached", "share"))).over(everyone).share)
        .withColumn("target", F.least("ceiling", F.col("share") * F.col("weight")))
        .select("source", "source_size", "target")
    )


def _thresholds(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole repeats, and the draw up to which one more is taken.

    After each level ``prefix`` is the boundary bucket and ``budget`` what the
    buckets below it leave; a source whose budget covers all its buckets has a
    prefix beyond the last one.
    """
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = (
        targets.withColumn("repeats", repeats)
        .withColumn("budget", F.col("target") - F.col("repeats") * F.col("source_size"))
        .withColumn("prefix", F.lit(0).cast("long"))
    )
    for level in range(1, LEVELS + 1):
        shift = BUCKET_BITS * (LEVELS - level)
        inside = docs.join(
            state.select(F.col("source").alias("of"), "prefix"),
            F.col("source").eqNullSafe(F.col("of"))
            & (F.shiftright("draw", shift + BUCKET_BITS) == F.col("prefix")),
        )
        histogram = inside.groupBy("source", F.shiftright("draw", shift).alias("bucket")).agg(
            F.sum("size").alias("bucket_size")
        )
        upto = F.sum("bucket_size").over(Window.partitionBy("source").orderBy("bucket"))
        boundary = (
            histogram.withColumn("upto", upto)
            .join(state.select(F.col("source").alias("of"), "budget"), F.col("source").eqNullSafe(F.col("of")))
            .where(F.col("upto") > F.col("budget"))
            .groupBy("of")
            .agg(F.min(F.struct("bucket", "upto", "bucket_size")).alias("edge"))
        )
        state = (
            state.join(boundary, F.col("source").eqNullSafe(F.col("of")), "left")
            .withColumn("budget", F.col("budget") - F.coalesce(F.col("edge.upto") - F.col("edge.bucket_size"), F.lit(0)))
            .withColumn("prefix", F.coalesce("edge.bucket", F.shiftleft(F.col("prefix") + 1, BUCKET_BITS)))
            .withColumn("edge_size", F.coalesce("edge.bucket_size", F.lit(0)))
            .drop("of", "edge")
        )
        state = saved(state, "mix-thresholds")
    # The draw on the edge is taken if that comes nearer to the budget.
    nearer = F.when(2 * F.col("budget") >= F.col("edge_size"), F.col("prefix") + 1).otherwise(F.col("prefix"))
    return state.select("source", "source_size", "target", "repeats", nearer.alias("threshold"))


def _sized(docs: DataFrame, id_column: str, text_column: str, source_column: str) -> DataFrame:
    """(doc_id, source, size, draw, row) for each document, ``row`` being all of it."""
    draw = F.shiftrightunsigned(F.xxhash64(id_column, text_column), 64 - LEVELS * BUCKET_BITS)
    return docs.select(
        F.col(id_column).alias("doc_id"),
        F.col(source_column).alias("source"),
        word_count(text_column).cast("long").alias("size"),
        draw.alias("draw"),
        F.struct("*").alias("row"),
    )


def _with_repeats(sized: DataFrame, sizes: DataFrame, weights: Sequence[int], max_repeats: int) -> DataFrame:
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = saved(source_targets(by_source, weights, max_repeats), "mix-targets")
    plan = _thresholds(sizes, targets).withColumnRenamed("source", "of").withColumnRenamed("repeats", "whole")
    repeats = F.least(F.col("whole") + (F.col("draw") < F.col("threshold")).cast("long"), F.lit(max_repeats))
    return sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).withColumn("repeats", repeats)


def mix_sources(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: Sequence[int] = (1, 2, 3),
    max_repeats: int = 3,
) -> DataFrame:
    """How often each document goes into a mix of the corpus's own size.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target`` (words wanted of its source), ``repeats`` (0 to
    ``max_repeats``) and ``taken`` (``size * repeats``). The draw depends on id
    and text only, so reruns agree; rows equal in both share it and are taken
    alike. A source's taken words miss its target by half the size of one
    draw at most. Null and empty texts have size 0, a null source is a source
    of its own, and an empty table gives an empty result.
    """
    sizes = saved(_sized(docs, id_column, text_column, source_column).drop("row"), "mix-sizes")
    return _with_repeats(sizes, sizes, weights, max_repeats).select(
        "doc_id", "source", "size", "source_size", "target", "repeats", (F.col("size") * F.col("repeats")).alias("taken")
    )


def mixed_documents(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: Sequence[int] = (1, 2, 3),
    max_repeats: int = 3,
) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as :func:`mix_sources`
    takes it. Texts are not shuffled unless there are very many sources."""
    sized = _sized(docs, id_column, text_column, source_column)
    sizes = saved(sized.drop("row"), "mix-sizes")
    taken = _with_repeats(sized, sizes, weights, max_repeats).where("repeats > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "repeats"))).select("row.*")
