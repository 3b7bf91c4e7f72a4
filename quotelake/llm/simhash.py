"""SimHash near-duplicates by multi-index hashing.

A fingerprint has 64 bits in two segments. Fingerprints within 4 bits of each
other are within 2 bits in one segment, so both lie within 1 bit of a common
value of it: every distinct fingerprint is filed under the small Hamming ball
around each of its segments, and those met under one key are compared over all
64 bits. Equal fingerprints are one row throughout, and a key yields a spanning
forest of its links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from quotelake.llm.graph import components
from quotelake.session import saved

SEED = 42
SEGMENT_BITS = 32
# Fingerprints under one key that are compared with each other; the members of
# larger groups meet under all values within half the distance instead.
GROUP_LIMIT = 8192
_CHUNK = 1 << 14
_SHIFT, _SEGMENT = np.uint64(SEGMENT_BITS), np.uint64((1 << SEGMENT_BITS) - 1)


def fingerprint(text: bytes | None, size: int = 4) -> int:
    """SimHash of the lower-cased text's word shingles, as a signed integer.

    A bit is set if more than half the shingle hashes have it. A text of fewer
    words is one shingle; without words it is zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    count = max(1, len(words) - size + 1)
    starts, ends = starts[:count], ends[-count:]
    digest = xxhash.xxh64_intdigest
    spans = zip(starts.tolist(), ends.tolist(), strict=True)
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), ">u8", len(starts))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _CHUNK):
        bits = np.unpackbits(hashes[at : at + _CHUNK].view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def simhash(text: str | Column, shingle_words: int = 4) -> Column:
    """64-bit SimHash of a text column; null counts as empty."""

    @arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(x.as_py(), shingle_words) for x in texts], pa.int64())

    return hashed((F.col(text) if isinstance(text, str) else text).cast("binary"))


def _ball(radius: int, width: int) -> np.ndarray:
    """Masks that flip at most ``radius`` of ``width`` bits."""
    bits = [1 << i for i in range(width)]
    return np.array([sum(x) for r in range(radius + 1) for x in combinations(bits, r)], np.uint64)


def _moved(fingerprints: Column, masks: np.ndarray) -> Column:
    """Array of the values reached from a column by each mask."""

    @arrow_udf("array<long>")
    def moved(values: pa.Array) -> pa.Array:
        points = values.to_numpy().view(np.uint64)[:, None] ^ masks
        offsets = np.arange(0, points.size + 1, len(masks), dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(points.ravel().view(np.int64)))

    return moved(fingerprints)


def _links(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Spanning links between fingerprints with equal keys; keys are sorted.

    A pair counts under one of its common keys only: the smallest value that is
    within one bit of both segments.
    """
    low = keys >> _SHIFT == 1
    value = keys & _SEGMENT
    root, links = np.arange(len(keys)), []
    first, step = np.arange(len(keys)), 0
    while len(first):
        step += 1
        first = first[first + step < len(keys)]
        first = first[keys[first] == keys[first + step]]
        a, b = prints[first], prints[first + step]
        shift = np.where(low[first], np.uint64(0), _SHIFT)
        x, y = a >> shift & _SEGMENT, b >> shift & _SEGMENT
        bit = (x ^ y) & (~(x ^ y) + np.uint64(1))  # the lowest that differs
        between = np.where(np.bitwise_count(x ^ y) == 2, np.minimum(x ^ bit, y ^ bit), x & y)
        here = between == value[first]
        close = here & (np.bitwise_count(a ^ b) <= max_bits) & (root[first] != root[first + step])
        for i in first[close].tolist():
            x, y = root[i], root[i + step]
            while root[x] != x:
                x = root[x]
            while root[y] != y:
                y = root[y]
            if x != y:
                root[max(x, y)] = min(x, y)
                links.append((i, i + step))
        while close.any() and (root[root] != root).any():
            root = root[root]
    pairs = prints.view(np.int64)[np.array(links, np.int64).reshape(-1, 2)]
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def _compare(max_bits: int, group_limit: int):
    """Links within sorted runs of one key; members of larger runs come out alone."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = prints = np.empty(0, np.uint64)
        crowded = None
        for batch in batches:
            new_keys, new_prints = (c.to_numpy().view(np.uint64) for c in batch.columns)
            keys, prints = np.concatenate((keys, new_keys)), np.concatenate((prints, new_prints))
            if not len(keys):
                continue
            last = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
            start = int(np.searchsorted(keys, crowded, "right")) if crowded is not None else 0
            alone = [prints[:start]]
            if last > start:
                yield _links(keys[start:last], prints[start:last], max_bits)
            rest = max(start, last)
            if len(keys) - rest > group_limit:
                crowded = keys[-1]
                alone.append(prints[rest:])
                rest = len(keys)
            keys, prints = keys[rest:], prints[rest:]
            members = pa.array(np.concatenate(alone).view(np.int64))
            yield pa.RecordBatch.from_arrays([members, pa.nulls(len(members), pa.int64())], ["a", "b"])
        yield _links(keys, prints, max_bits)

    return compare


def fingerprint_links(prints: DataFrame, max_bits: int, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``max_bits`` of each other,
    directly or through others. ``prints`` has distinct values in ``fingerprint``."""
    if not 0 <= max_bits <= 5:
        raise ValueError("two segments and balls of one bit find distances up to 5")
    near = _ball(1, SEGMENT_BITS)
    keyed = [
        prints.select(
            F.explode(_moved(F.col("fingerprint").bitwiseAND(0xFFFFFFFF), near | np.uint64(1 << SEGMENT_BITS))).alias("key"),
            "fingerprint",
        ),
        prints.select(
            F.explode(_moved(F.shiftrightunsigned("fingerprint", SEGMENT_BITS), near)).alias("key"), "fingerprint"
        ),
    ]
    met = keyed[0].unionByName(keyed[1]).repartition("key").sortWithinPartitions("key")
    found = saved(met.mapInArrow(_compare(max_bits, group_limit), "a long, b long"), "simhash-links")
    # At most as many fingerprints as the ball has values share one of them. Two within
    # ``max_bits`` have a point between them within half of that, rounded down, of one and,
    # rounded up, of the other; both are near enough to any centre as close as the first.
    crowded = found.where("b IS NULL").select(F.col("a").alias("fingerprint")).distinct()
    around = crowded.select("fingerprint", F.explode(_moved(F.col("fingerprint"), _ball((max_bits + 1) // 2, 64))).alias("point"))
    inner = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("point"))) <= max_bits // 2
    centred = around.withColumn("b", F.min(F.when(inner, F.col("fingerprint"))).over(Window.partitionBy("point")))
    return found.where("b IS NOT NULL").unionByName(
        centred.where(F.col("fingerprint") != F.col("b")).select(F.col("fingerprint").alias("a"), "b").distinct()
    )


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 4,
    max_bits: int = 4,
) -> DataFrame:
    """Group documents whose SimHashes differ in at most ``max_bits`` bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest id reachable over links. Null
    and empty texts have the fingerprint zero and are linked like any other.
    Repeated rows link like copies; a null id is never the smallest unless all
    are null.
    """
    hashed = saved(
        docs.select(F.col(id_column).alias("doc_id"), simhash(text_column, shingle_words).alias("fingerprint")),
        "simhash",
    )
    distinct = saved(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    roots = components(fingerprint_links(distinct, max_bits), "a", "b")
    member = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    # Saved, so that adaptive execution can split a very large component in the join.
    smallest = saved(member.groupBy(F.col("root").alias("of")).agg(F.min("first").alias("component_id")), "simhash-components")
    named = member.join(smallest, F.col("root") == F.col("of")).select(F.col("fingerprint").alias("print"), "component_id")
    return hashed.join(named, F.col("fingerprint") == F.col("print")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
