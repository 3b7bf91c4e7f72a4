"""Fixity audit of web archives by Merkle trees over ordered offset ranges.

Each record is hashed with its place; the records that start in one range of
offsets give a leaf, and neighbouring ranges are hashed together level by level
up to the archive's root. Two replicas are compared from the roots down:
only the children of nodes that differ are looked at, until the ranges
with damage are found. Their records are matched by id and content, so a lost record is
one missing record, although all that follow it moved. No node has more than ``FANOUT``
children, and no leaf more records than fit into its range, however large an archive is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.session import saved

RANGE_BYTES = 1 << 20
FANOUT = 16
ARCHIVE_BYTES = 1 << 27


def warc_records(pages: DataFrame, date: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Pages as WARC resource records laid out in archives.

    Returns ``record_id``, ``archive``, ``offset`` and ``record`` (binary). Every task writes
    archives of its own, with pages in the order in which it reads them, and begins
    another after ``ARCHIVE_BYTES``; so no page is shuffled. Save the result before using
    it twice. A null address is left out of the header, a null page has an empty body.
    """
    body = F.coalesce(F.col(html_column), F.lit("")).cast("binary")
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:sha1:"),
        F.sha1(F.concat_ws("\n", F.col(id_column).cast("string"), url_column).cast("binary")),
        F.lit(f">\r\nWARC-Date: {date}\r\n"),
        F.coalesce(F.concat(F.lit("WARC-Target-URI: "), url_column, F.lit("\r\n")), F.lit("")),
        F.lit("Content-Type: text/html\r\nContent-Length: "),
        F.octet_length(body),
        F.lit("\r\n\r\n"),
    )
    record = F.concat(header.cast("binary"), body, F.lit("\r\n\r\n").cast("binary"))
    records = pages.select(F.col(id_column).alias("record_id"), record.alias("record"))
    kind = records.schema["record_id"].dataType.simpleString()
    return records.mapInArrow(_laid_out(ARCHIVE_BYTES), f"record_id {kind}, archive long, offset long, record binary")


def _laid_out(archive_bytes: int):
    def laid_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Bytes written by this task, and where its current archive starts.
        written, current, start = 0, -1, 0
        for batch in batches:
            if not len(batch):
                continue
            lengths = pc.binary_length(batch["record"]).to_numpy(zero_copy_only=False).astype(np.int64)
            at = written + np.cumsum(lengths) - lengths
            archive = at // archive_bytes
            new = archive != np.concatenate(([current], archive[:-1]))
            starts = np.maximum.accumulate(np.where(new, at, start))
            written, current, start = int(at[-1] + lengths[-1]), int(archive[-1]), int(starts[-1])
            columns = [batch["record_id"], pa.array((TaskContext.get().partitionId() << 32) + archive), pa.array(at - starts), batch["record"]]
            yield pa.RecordBatch.from_arrays(columns, ["record_id", "archive", "offset", "record"])

    return laid_out


def _joined(children: str, order: str) -> Column:
    """Hash of the children's hashes in their order."""
    ordered = F.array_sort(F.collect_list(F.struct(order, children)))
    return F.sha2(F.concat_ws(",", F.transform(ordered, lambda x: F.concat_ws(":", x[order].cast("string"), x[children]))), 256)


def hash_tree(records: DataFrame, levels: int) -> list[DataFrame]:
    """Hashes from the records (level 0) up to the roots (the last level).

    Every level has ``archive``, ``node``, ``parent`` and ``hash``.
    """
    content = F.sha2(F.coalesce("record", F.lit(b"")), 256)
    leaves = records.select(
        "archive", F.col("offset").alias("node"), F.floor(F.col("offset") / RANGE_BYTES).alias("parent"), content.alias("hash"), "record_id"
    )
    tree = [saved(leaves, "fixity-records")]
    for _ in range(levels):
        up = tree[-1].groupBy("archive", F.col("parent").alias("of")).agg(_joined("hash", "node").alias("hash"))
        tree.append(saved(up.select("archive", F.col("of").alias("node"), F.floor(F.col("of") / FANOUT).alias("parent"), "hash"), "fixity-level"))
    return tree


def _matched(records: DataFrame, moved: bool) -> DataFrame:
    """Differences between records of both replicas (``ours`` tells whose)."""
    ours, place = F.col("ours"), F.col("node")
    counts = [F.count_if(ours).alias("here"), F.count_if(~ours).alias("there")]
    places = [F.min(F.when(ours, place)).alias("first"), F.min(F.when(~ours, place)).alias("second")]
    contents = records.groupBy("archive", "record_id", "hash").agg(*counts, *places)
    lost, new = F.greatest(F.col("here") - F.col("there"), F.lit(0)), F.greatest(F.col("there") - F.col("here"), F.lit(0))
    lacking = contents.groupBy("archive", "record_id").agg(
        F.sum(lost).alias("lost"),
        F.sum(new).alias("new"),
        F.coalesce(F.min(F.when(lost > 0, F.col("first"))), F.min(F.when(new > 0, F.col("second")))).alias("offset"),
        F.min(F.when(F.col("first") != F.col("second"), F.col("first"))).alias("left"),
    )
    # A lost content and a new one under one id are a changed record.
    kinds = {
        "changed": (F.col("lost") > 0) & (F.col("new") > 0),
        "missing": F.col("lost") > F.col("new"),
        "added": F.col("new") > F.col("lost"),
        "moved": F.lit(moved) & (F.col("lost") == 0) & (F.col("new") == 0) & F.col("left").isNotNull(),
    }
    found = F.array_compact(F.array(*[F.when(condition, F.lit(kind)) for kind, condition in kinds.items()]))
    return lacking.select("archive", F.coalesce("offset", "left").alias("offset"), "record_id", F.explode(found).alias("damage"))


def audit_replicas(first: DataFrame, second: DataFrame, moved: bool = False) -> DataFrame:
    """Records in which two replicas of the same archives differ.

    Both have ``record_id``, ``archive``, ``offset`` and ``record``. Returns
    ``archive``, ``offset``, ``record_id`` and ``damage``: ``changed``, ``missing``
    (only in the first) or ``added`` (only in the second). Intact records that lie at
    another offset are no damage; with ``moved`` they are listed as such. Equal replicas,
    empty ones too, give no rows. A null record has the hash of an empty one. Records of
    an archive that share an id are matched by content, and each kind of damage to them
    is reported once, at the least offset.
    """
    reach = first.select("offset").unionByName(second.select("offset")).agg(F.max("offset")).first()[0] or 0
    levels, ranges = 1, reach // RANGE_BYTES + 1
    while ranges > 1:
        levels, ranges = levels + 1, -(-ranges // FANOUT)
    ours, theirs = hash_tree(first, levels), hash_tree(second, levels)
    suspects = None
    for level in range(levels, 0, -1):
        sides = []
        for tree, name in ((ours, "ours"), (theirs, "theirs")):
            nodes = tree[level]
            if suspects is not None:
                nodes = nodes.join(suspects, ["archive", "parent"], "left_semi")
            sides.append(nodes.select("archive", "node", F.col("hash").alias(name)))
        differing = sides[0].join(sides[1], ["archive", "node"], "full").where(~F.col("ours").eqNullSafe(F.col("theirs")))
        suspects = saved(differing.select("archive", F.col("node").alias("parent")), "fixity-suspects")
    records = [
        tree[0].join(suspects, ["archive", "parent"], "left_semi").withColumn("ours", F.lit(tree is ours)) for tree in (ours, theirs)
    ]
    return _matched(records[0].unionByName(records[1]), moved)
