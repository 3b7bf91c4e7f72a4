"""Generic relational building blocks: top-k per group and new-keys-only.

Top-k uses ``row_number`` over a window filtered to ``<= k``. Up to k = 1,000
Spark plans it with a partial ``WindowGroupLimit`` before the shuffle, so each
map task ships at most k rows per group; beyond that a group is first cut down
in parts. Either way a hot group does not land whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.schemas import KEY


# Spark limits groups before a shuffle up to this rank
# (``spark.sql.optimizer.windowGroupLimitThreshold``).
PUSHED_LIMIT = 1000
PARTS = 64


def limited_in_parts(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank: Column, by: Sequence[str]
) -> DataFrame:
    """Rows that can be among the first ``k`` ranks of their group.

    Only acts above the limit Spark pushes down: rows are dealt into parts by a
    hash of the ``by`` columns, ranked there, and at most ``k`` ranks of each
    part go on.
    """
    if k <= PUSHED_LIMIT:
        return df
    part = F.pmod(F.xxhash64(*by), F.lit(PARTS))
    w = Window.partitionBy(*group, "_part").orderBy(*order)
    return df.withColumn("_part", part).withColumn("_rank", rank.over(w)).where(F.col("_rank") <= k).drop("_part", "_rank")


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    *,
    position: str = "position",
    skip: int = 0,
) -> DataFrame:
    """Rows ranked ``skip+1 .. k`` within each group, with a 1-based position.

    ``order`` must break ties deterministically where callers care about which
    tied row is kept.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy(*group).orderBy(*order)
    df = limited_in_parts(df, group, order, k, F.row_number(), df.columns)
    ranked = df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= k)
    if skip:
        ranked = ranked.where(F.col(position) > skip)
    return ranked


def first_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each group under ``order`` (top-1 per group)."""
    return top_k_per_group(df, group, order, 1, position="_first_rank").drop("_first_rank")


def new_keys_only(
    staged: DataFrame, existing: DataFrame, key: Sequence[str] = KEY, days: DataFrame | None = None
) -> DataFrame:
    """Staged rows whose key is not in ``existing`` (a left anti join).

    When ``days`` (one ``snapshot_date`` column) lists the days the staged
    rows can touch, ``existing`` is first cut to those days by a semi join,
    which lets Spark prune day partitions of a partitioned Silver. The day
    list holds at most one row per calendar day, so it is broadcast whatever
    the data volume.
    """
    key = list(key)
    existing = existing.select(*key)
    if days is not None:
        existing = existing.join(F.broadcast(days.distinct()), "snapshot_date", "left_semi")
    return staged.join(existing, key, "left_anti")
