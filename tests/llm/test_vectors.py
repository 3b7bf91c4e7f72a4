"""Embedding links against all pairs compared one by one."""

from __future__ import annotations

import math

import numpy as np
import pytest

from quotelake.llm.vectors import near_duplicate_vectors


def slow_links(rows, threshold):
    """vec_id -> (links, smallest reachable id) over all pairs."""
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in rows}
    near = {i: {j for j in unit if i != j and unit[i] @ unit[j] >= threshold} for i in unit}
    out = {}
    for i in unit:
        reached, todo = {i}, [i]
        while todo:
            new = near[todo.pop()] - reached
            reached |= new
            todo += new
        out[i] = (len(near[i]), min(reached))
    return out


@pytest.mark.parametrize("block", [16384, 20])
def test_matches_all_pairs(spark, block):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 8))
    rows = []
    for i in range(240):
        v = centres[i % 12] + rng.normal(size=8) * rng.choice([0.05, 0.3, 0.6])
        rows.append((i, [float(x) for x in v]))
    rows += [(300 + i, rows[5][1]) for i in range(30)]
    want = slow_links(rows, 0.9)
    odd = [None, [], [0.0] * 8, [1.0, None] + [0.0] * 6, [math.nan] * 8, [math.inf] * 8, [1.0, 2.0]]
    want |= {400 + i: (0, 400 + i) for i in range(len(odd))}
    table = spark.createDataFrame(
        [(i, v, 1) for i, v in rows] + [(400 + i, v, None) for i, v in enumerate(odd)],
        "vec_id long, embedding array<double>, links int",
    ).repartition(4)
    got = near_duplicate_vectors(table, block=block).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want
    assert all(r.kept == (r.vec_id == r.component_id) for r in got) and len(got) == len(want)


@pytest.mark.parametrize("block", [16384, 20])
def test_every_length_is_compared(spark, block):
    rng = np.random.default_rng(5)
    rows = []
    for start, length, n in ((0, 6, 90), (1000, 9, 60), (2000, 2, 3)):
        centres = rng.normal(size=(7, length))
        rows.append([(start + i, (centres[i % 7] + 0.2 * rng.normal(size=length)).tolist()) for i in range(n)])
    want = {}
    for same in rows:
        want |= slow_links(same, 0.9)
    table = spark.createDataFrame(sum(rows, []), "vec_id long, embedding array<double>").repartition(3)
    got = near_duplicate_vectors(table, block=block).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want and len(got) == len(want)


def test_no_rows_and_null_ids(spark):
    schema = "vec_id long, embedding array<float>"
    assert near_duplicate_vectors(spark.createDataFrame([], schema)).collect() == []
    got = near_duplicate_vectors(spark.createDataFrame([(None, [1.0, 0.0]), (3, [2.0, 0.0])], schema)).collect()
    assert sorted(map(tuple, got), key=str) == [(3, 1, 3, True), (None, 1, 3, False)]
    # Three groups: two with an id each, one without any.
    x, y, z = [1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 1.0]
    rows = [(1, x), (None, [1.0, 0.1, 0.0]), (2, y), (None, [0.0, 1.0, 0.1]), (None, z), (None, z), (None, [0.1, 0.0, 1.0])]
    got = near_duplicate_vectors(spark.createDataFrame(rows, schema)).collect()
    want = [(1, 1, 1, True), (2, 1, 2, True), (None, 1, 1, False), (None, 1, 2, False), (None, 2, None, False), (None, 2, None, False), (None, 2, None, True)]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_one_id_is_one_item_and_large_vectors_link(spark):
    x, y, z = [1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 1.0]
    rows = [(3, x), (7, x), (7, y), (8, y), (9, z), (5, [1e200, 0.0]), (6, [2e200, 0.0]), (4, [1e-200, 0.0])]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {(r.vec_id, r.component_id) for r in got} == {(3, 3), (7, 3), (8, 3), (9, 9), (4, 4), (5, 4), (6, 4)}
