"""Embedding near-duplicates by an exact metric range join.

On unit vectors a cosine of ``t`` is a distance of ``sqrt(2 - 2t)``. Every
vector belongs to the cell of its nearest pivot and is also sent to each cell
that a partner within that distance may belong to: by the triangle inequality
its distance to that cell's pivot then exceeds that to its own by twice the
range at most, and it lies within the range of the plane midway between the two
pivots. So a vector meets all its partners in its own cell, and cells
are joined independently. Vectors of each length have pivots and cells of their
own. A cell's members and visitors are compared in blocks
of bounded size, whatever the cell holds, and only counts of links and
spanning links leave a block. Equal vectors are compared once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.graph import components
from quotelake.session import saved

# Vectors wanted in a cell and compared in a block, and the most pivots used.
BLOCK = 16384
MAX_PIVOTS = 1024
# Single precision decides all but this far from the threshold.
_CLEAR = 1e-4
_ROWS = 1024


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of equal length as unit vectors."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    # First by the largest component, so that no square overflows or vanishes.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _visits(vectors: np.ndarray, pivots: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(vector, cell) of every visit, and each vector's own cell."""
    squares = np.maximum(0.0, 2.0 - 2.0 * vectors @ pivots.T)
    own, near = squares.argmin(axis=1), np.sqrt(squares)
    apart = np.sqrt(np.maximum(0.0, 2.0 - 2.0 * pivots @ pivots.T))
    inside = near - near.min(axis=1, keepdims=True) <= 2 * radius + 1e-9
    inside &= squares - squares.min(axis=1, keepdims=True) <= 2 * radius * apart[own] + 1e-7
    return *np.nonzero(inside), own


def _cells(pivots: dict[int, tuple[int, np.ndarray]], radius: float):
    """Rows of (cell, own cell?, id, vector, copies) for every cell a vector visits.

    ``pivots`` has the number of the first cell and the pivots for each length.
    """

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["vector"]).to_numpy(zero_copy_only=False)
            for length in np.unique(lengths).tolist():
                same = np.flatnonzero(lengths == length)
                first, centres = pivots[length]
                row, cell, own = _visits(_matrix(batch["vector"].take(pa.array(same))), centres, radius)
                columns = [pa.array(first + cell), pa.array(own[row] == cell)]
                columns += [batch[name].take(pa.array(same[row])) for name in ("id", "vector", "copies")]
                yield pa.RecordBatch.from_arrays(columns, ["cell", "own", "id", "vector", "copies"])

    return cells


def _compare(threshold: float):
    def compare(block: pa.Table) -> pa.Table:
        """Links of a block's members with its visitors: a count for each
        member, and the smallest id that each reaches within the block."""
        block = block.combine_chunks()
        ids, copies = block["id"].to_numpy(), block["copies"].to_numpy()
        role = block["member"].to_numpy(zero_copy_only=False)
        members, visitors = np.flatnonzero(role), np.flatnonzero(~role)
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        if len(members) and len(visitors):
            exact = _matrix(block["vector"].combine_chunks())
            rough = exact.astype(np.float32)
            for at in range(0, len(members), _ROWS):
                some = members[at : at + _ROWS]
                cosines = rough[some] @ rough[visitors].T
                for i, j in zip(*np.nonzero(np.abs(cosines - threshold) <= _CLEAR), strict=True):
                    cosine = exact[some[i]] @ exact[visitors[j]]
                    cosines[i, j] = 2.0 if cosine >= threshold else -2.0
                linked = cosines >= threshold
                for i in np.flatnonzero(linked.any(axis=1)):
                    x, found = some[i], visitors[linked[i]]
                    found = found[ids[found] != ids[x]]
                    links[x] = copies[found].sum()
                    joined = np.append(found, x)
                    while (root[joined] != joined).any():
                        joined = np.unique(root[joined])
                    root[joined] = joined[ids[joined].argmin()]
        while (root[root] != root).any():
            root = root[root]
        return pa.table({"id": ids, "links": links, "root": ids[root]})

    return compare


def range_join(vectors: DataFrame, threshold: float, block: int = BLOCK) -> DataFrame:
    """(id, links, root) for distinct vectors, several rows for each.

    ``links`` are to be summed and count the copies of linked vectors; each
    (id, root) is a link, and together they join all that belongs together.
    """
    sized = vectors.withColumn("length", F.size("vector"))
    # One row for each length.
    wanted = sized.groupBy("length").agg(F.greatest(F.lit(1), F.least(F.lit(MAX_PIVOTS), F.floor(F.count("*") / block))).alias("wanted"))
    # Pivots spread by hash, one from each share of a length's vectors; any choice is exact.
    share = F.pmod(F.xxhash64("id", "vector"), "wanted").alias("share")
    sample = sized.join(F.broadcast(wanted), "length").groupBy("length", share).agg(F.min_by("vector", "id").alias("vector"))
    sample = sample.select("length", "vector").toArrow().sort_by("length").combine_chunks()
    pivots = {}
    for length in sample["length"].unique().to_pylist():
        places = np.flatnonzero(sample["length"].to_numpy() == length)
        pivots[length] = int(places[0]), _matrix(sample["vector"].take(pa.array(places)).combine_chunks())
    radius = math.sqrt(2 - 2 * threshold)
    schema = f"cell long, own boolean, id long, vector {vectors.schema['vector'].dataType.simpleString()}, copies long"
    placed = saved(vectors.select("id", "vector", "copies").mapInArrow(_cells(pivots, radius), schema), "vector-cells")
    # One row per pivot at most.
    sizes = placed.groupBy("cell").agg(
        F.ceil(F.count_if("own") / block).alias("own_blocks"), F.ceil(F.count("*") / block).alias("all_blocks")
    )
    sized = placed.join(F.broadcast(sizes), "cell")
    spread = F.xxhash64("id", "vector")

    def every(blocks: str):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))

    members = sized.where("own").select(
        "cell", F.pmod(spread, "own_blocks").alias("i"), every("all_blocks").alias("j"), F.lit(True).alias("member"), "id", "vector", "copies"
    )
    visitors = sized.select(
        "cell", every("own_blocks").alias("i"), F.pmod(spread, "all_blocks").alias("j"), F.lit(False).alias("member"), "id", "vector", "copies"
    )
    blocks = members.unionByName(visitors).groupBy("cell", "i", "j")
    return blocks.applyInArrow(_compare(threshold), "id long, links long, root long")


def _same_items(rows: DataFrame, distinct: DataFrame) -> DataFrame:
    """(id, root) that joins the different vectors of rows with one id."""
    vector = F.xxhash64("vector")
    several = rows.where("item IS NOT NULL").groupBy("item").agg(F.min(vector).alias("a"), F.max(vector).alias("b")).where("a != b")
    held = rows.join(several, "item", "left_semi").join(distinct.select(F.col("vector").alias("of"), "id"), F.col("vector") == F.col("of"))
    least = held.groupBy(F.col("item").alias("one")).agg(F.min("id").alias("root"))
    return held.join(least, F.col("item") == F.col("one")).select("id", "root")


def near_duplicate_vectors(
    table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", threshold: float = 0.9, block: int = BLOCK
) -> DataFrame:
    """Link all vectors whose cosine is at least ``threshold``, in double precision.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id reachable over links) and
    ``kept`` (whether that is its own). Vectors that are null, empty, zero, or
    hold a null or non-finite component link with nothing, and others only with
    those of their length. Rows with equal vectors are copies of each other; rows with one id
    are one item, in one component whatever their vectors. Each row without an
    id is an item of its own, kept only as the first of a component without ids.
    """
    # Saved, since the numbers would change if they were computed again.
    numbered = table.select(F.col(id_column).cast("long").alias("item"), F.col(vector_column).alias("vector"), F.monotonically_increasing_id().alias("number"))
    rows = saved(numbered, "numbered-vectors")
    row = F.struct(F.col("item").isNull().alias("unnamed"), "item", "number")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    copies = rows.where(usable).groupBy("vector").agg(F.min(row).alias("first"), F.count("*").alias("copies"))
    # A vector is known by the number of its first row, those of one id by the smallest.
    named = copies.where(~F.col("first.unnamed"))
    items = saved(named.groupBy("first.item").agg(F.min("first.number").alias("id")), "vector-items")
    distinct = saved(
        named.join(items, F.col("first.item") == F.col("item"))
        .drop("item")
        .unionByName(copies.where("first.unnamed").withColumn("id", F.col("first.number"))),
        "distinct-vectors",
    )
    found = saved(range_join(distinct, threshold, block), "vector-links")
    roots = components(found.select("id", "root").unionByName(_same_items(rows.where(usable), distinct)), "id", "root")
    linked = found.groupBy("id").agg(F.sum("links").alias("links"))
    members = (
        distinct.join(linked, "id", "left")
        .join(roots, F.col("id") == F.col("node"), "left")
        .withColumn("root", F.coalesce("root", "id"))
    )
    # Saved, so that adaptive execution can split a very large component in the join.
    smallest = saved(members.groupBy(F.col("root").alias("component")).agg(F.min("first").alias("best")), "vector-components")
    classes = members.join(smallest, F.col("root") == F.col("component")).select(
        F.col("vector").alias("of"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "best"
    )
    return (
        rows.withColumn("key", F.when(usable, F.col("vector")))
        .join(classes, F.col("key") == F.col("of"), "left")
        .withColumn("best", F.coalesce("best", row))
        .select(
            F.col("item").alias("vec_id"),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.col("best.item").alias("component_id"),
            F.when(F.col("item").isNull(), F.col("number") == F.col("best.number")).otherwise(F.col("item").eqNullSafe(F.col("best.item"))).alias("kept"),
        )
    )
