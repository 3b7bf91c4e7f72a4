"""Merkle manifests against a tree built in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest

from quotelake.llm.manifest import folded, manifest, proof_hash

SCHEMA = "n long, part string, text string, hash string"


def sha(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [sha(*nodes[k : k + 16]) for k in range(0, len(nodes), 16)]
    return nodes[0]


def check(spark, rows: list[tuple]) -> None:
    """``hash`` is a column of the caller's whose name the operator uses too."""
    table = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA).repartition(3)
    found = manifest(table, ["n", "part", "text"], "n", "part", keep=["hash"])
    found = found.withColumn("up", folded("leaf")).withColumn("sides", proof_hash()).collect()
    parts: dict = {}
    for row in rows:
        parts.setdefault(row[1], []).append(row)
    subroots = {
        part: plain_root([leaf(r) for r in sorted(own, key=lambda r: (r[0] is None, r[0] or 0, leaf(r)))]) for part, own in parts.items()
    }
    root = plain_root([subroots[part] for part in sorted(parts, key=lambda part: (part is not None, (part or "").encode()))])
    assert sorted(r.leaf for r in found) == sorted(map(leaf, rows))
    for r in found:
        assert (r.subroot, r.root, r.up, r.hash) == (subroots[r.part], root, root, "x")
        assert r.sides == sha(*(run.before + run.after for run in r.proof))


@pytest.mark.parametrize("sizes", [[1], [1, 1], [16, 17, 1], [257, 3]])
def test_groups_of_many_sizes(spark, sizes):
    names = [None, "", "b", "ä"]
    check(spark, [(k * 7 - 50, names[g], f"t{k}") for g, size in enumerate(sizes) for k in range(size)])


def test_sparse_ids_over_the_whole_range(spark):
    draw = random.Random(2)
    ids = {draw.randrange(-(1 << 63), 1 << 63) for _ in range(300)} | {-(1 << 63), (1 << 63) - 1, 0, 63, 64, -1}
    check(spark, [(k, "ab"[k % 2], None) for k in ids])


def test_repeated_rows_and_ids(spark):
    check(spark, [(1, "a", "x"), (1, "a", "x"), (1, "a", "y"), (None, "a", "x"), (None, "a", "x"), (None, None, None), (0, "a", "z")])


def test_no_rows(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert manifest(table, ["n"], "n", "part").collect() == []
