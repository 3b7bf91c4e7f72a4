"""Merkle manifest of a dataset: one hash for all rows, and a proof for each.

Rows are leaves, in order of their id within their group (such as a source).
Hashes of ``RUN`` neighbours are hashed together level by level up to the group's
root, and the groups' roots, in order of their names, up to the dataset's.
Whoever knows the root can check one row by its proof, the hashes beside its way up.

A leaf's place is the number of smaller ids in its group. Rows are not sorted for
that: each group's ids are kept as bitmaps, in words of 64 ids of which only
those in use exist, built from each task's rows and merged. A directory has the
number of ids before each word, so a place is looked up as that number and the
lower bits set in one word. The places say which slot of which run a hash fills.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.session import saved

RUN = 16
RUN_BITS = 4
# Ids in a bitmap word, and words in a part of the directory, as powers of two.
WORD_BITS = 6
PART_BITS = 10
# Rows without an id come after all others.
LAST_ID = (1 << 63) - 1


def row_hash(*columns: str | Column) -> Column:
    """SHA-256 of a row in lowercase hex: each value as its bytes in UTF-8, a colon
    and its text, or ``-`` for null, so that no two rows are written alike."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _ids_before(counts: DataFrame, low: int, high: int) -> DataFrame:
    """(part, key, before) for counts ``n`` by (part, key): the sum over smaller keys.

    Sums run within parts of the directory and over the parts' own sums, so no
    task sees more than ``2 ** PART_BITS`` rows of a group.
    """
    earlier = Window.partitionBy("part", "above").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    whole = high - low < 1 << PART_BITS
    counts = counts.withColumn("above", F.lit(0) if whole else F.shiftright("key", PART_BITS))
    inside = counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    if not whole:
        sums = saved(counts.groupBy("part", F.col("above").alias("key")).agg(F.sum("n").alias("n")), "manifest-directory")
        above = _ids_before(sums, low >> PART_BITS, high >> PART_BITS).select("part", F.col("key").alias("above"), F.col("before").alias("outside"))
        inside = inside.join(above, ["part", "above"]).withColumn("before", F.col("before") + F.col("outside"))
    return inside.select("part", "key", "before")


def _placed(leaves: DataFrame) -> DataFrame:
    """Saved leaves (``part``, ``id``, ``hash``, ``row``) with their ``place`` from 0 on."""
    word = F.shiftright("id", WORD_BITS).alias("key")
    bit = f"cast(id & {(1 << WORD_BITS) - 1} AS INT)"
    words = saved(leaves.groupBy("part", word).agg(F.bit_or(F.expr(f"shiftleft(1L, {bit})")).alias("ids"), F.count(F.lit(1)).alias("n")), "manifest-bitmaps")
    if not words.where(F.col("n") > F.bit_count("ids")).isEmpty():
        # Several rows have one id: all get numbers of their own, in order.
        ordered = leaves.orderBy("part", "id", "hash", "row").withColumn("id", F.monotonically_increasing_id())
        return _placed(saved(ordered, "manifest-numbered"))
    low, high = words.agg(F.min("key"), F.max("key")).first()
    if low is None:
        return leaves.withColumn("place", F.lit(0).cast("long"))
    directory = words.join(_ids_before(words.select("part", "key", "n"), low, high), ["part", "key"])
    lower = F.col("ids").bitwiseAND(F.expr(f"~shiftleft(-1L, {bit})"))
    found = leaves.withColumn("key", word).join(directory.select("part", "key", "ids", "before"), ["part", "key"])
    return found.withColumn("place", F.col("before") + F.bit_count(lower)).select(*leaves.columns, "place")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """Runs of neighbours, from the leaves up to one for each part.

    Each has ``part``, ``run``, its ``slots`` in order and their joint ``hash``. A part's
    only node is its root already and keeps its hash.
    """
    nodes, levels = _placed(leaves), []
    while True:
        slot = F.col("place").bitwiseAND(F.lit(RUN - 1)).cast("int")
        entry = F.struct(slot.alias("key"), F.struct("hash", "row", "kept").alias("value"))
        runs = nodes.groupBy("part", F.shiftright("place", RUN_BITS).alias("run")).agg(F.map_from_entries(F.collect_list(entry)).alias("by"))
        slots = F.transform(F.sequence(F.lit(0), F.size("by") - 1), lambda i: F.element_at("by", i))
        runs = runs.select("part", "run", slots.alias("slots"))
        alone = (F.col("run") == 0) & (F.size("slots") == 1)
        joint = F.when(alone, F.col("slots")[0]["hash"]).otherwise(F.sha2(F.concat_ws("", "slots.hash"), 256))
        levels.append(saved(runs.withColumn("hash", joint), "manifest-runs"))
        if not (levels[-1].agg(F.max("run")).first()[0] or 0):
            return levels
        # Only leaves carry the caller's columns.
        nodes = levels[-1].select("part", F.col("run").alias("place"), "hash", F.lit(None).cast("long").alias("row"), F.lit(None).cast("string").alias("kept"))


def _with_proofs(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Leaves with ``proof``; ``tops`` has ``part``, the ``proof`` of its root and more."""
    above = tops.withColumn("run", F.lit(0).cast("long"))
    rest = [c for c in above.columns if c not in ("part", "run", "proof")]
    for level in reversed(levels):
        inside = level.drop("hash").join(above, ["part", "run"])
        one = inside.select("part", "run", "slots", "proof", *rest, F.posexplode("slots").alias("slot", "node"))
        beside = F.struct(
            F.concat_ws("", F.slice("slots.hash", F.lit(1), F.col("slot"))).alias("before"),
            F.concat_ws("", F.slice("slots.hash", F.col("slot") + 2, F.lit(RUN))).alias("after"),
        )
        alone = (F.col("run") == 0) & (F.size("slots") == 1)
        proof = F.when(alone, F.col("proof")).otherwise(F.concat(F.array(beside), "proof"))
        place = F.shiftleft("run", RUN_BITS) + F.col("slot")
        above = one.select("part", place.alias("run"), proof.alias("proof"), "node", *[c for c in rest if c != "node"])
        rest = [c for c in above.columns if c not in ("part", "run", "proof", "node")]
    return above


def manifest(rows: DataFrame, columns: Sequence[str], id_column: str, group_column: str, keep: Sequence[str] = ()) -> DataFrame:
    """Every row's leaf, its group's root, the dataset's root, and its proof.

    ``columns`` are hashed; ``id_column`` (an integer) orders the rows of a group, and
    groups go by name as UTF-8 bytes. Returns ``id_column``, ``group_column`` and
    ``keep`` as they are, with ``leaf``, ``subroot``, ``root`` and ``proof``: an array, from the
    leaf up, of the joined hashes ``before`` and ``after`` its way in each run.

    A null group comes first, a null id last. Rows that repeat an id, or have none,
    are leaves of their own, in order of their hashes. An empty table gives no rows.
    """
    # A prefix tells the null group from an empty name and keeps the order.
    part = F.coalesce(F.concat(F.lit("="), F.col(group_column).cast("string")), F.lit(""))
    kept = F.struct(*[F.col(c).alias(f"c{i}") for i, c in enumerate([id_column, group_column, *keep])])
    leaves = saved(
        rows.select(
            part.alias("part"),
            F.coalesce(F.col(id_column).cast("long"), F.lit(LAST_ID)).alias("id"),
            row_hash(*columns).alias("hash"),
            F.monotonically_increasing_id().alias("row"),
            kept.alias("kept"),
        ),
        "manifest-leaves",
    )
    groups = _levels(leaves)
    subroots = groups[-1].select("part", "hash").orderBy("part").select(
        F.lit("").alias("part"), F.monotonically_increasing_id().alias("id"), "hash", F.lit(0).alias("row"), F.struct("part").alias("kept")
    )
    dataset = _levels(saved(subroots, "manifest-subroots"))
    nothing = F.array().cast("array<struct<before:string,after:string>>")
    root = dataset[-1].select("part", F.col("hash").alias("root"), nothing.alias("proof"))
    tops = _with_proofs(dataset, root).select(F.col("node.kept.part").alias("part"), "root", F.col("node.hash").alias("subroot"), "proof")
    found = _with_proofs(groups, tops)
    names = [id_column, group_column, *keep]
    return found.select(
        *[F.col(f"node.kept.c{i}").alias(c) for i, c in enumerate(names)], F.col("node.hash").alias("leaf"), "subroot", "root", "proof"
    )


def folded(leaf: str | Column, proof: str | Column = "proof") -> Column:
    """The root that a leaf and a proof lead to; the dataset's if neither was changed."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda up, run: F.sha2(F.concat(run["before"], up, run["after"]), 256))


def proof_hash(proof: str | Column = "proof") -> Column:
    """SHA-256 of all hashes of a proof, from the leaf up, left to right."""
    return F.sha2(F.concat_ws("", F.transform(proof, lambda run: F.concat(run["before"], run["after"]))), 256)
