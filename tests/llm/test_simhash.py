"""SimHash groups against a brute-force version over all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash

from quotelake.llm.graph import components
from quotelake.llm.simhash import fingerprint_links, near_duplicates


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def slow_groups(values, max_bits):
    """Smallest member reachable from each value, over links within max_bits."""
    group = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= max_bits and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def signed(value):
    return value - (1 << 64) if value >> 63 else value


def test_groups_of_texts(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n ", "one", "One", "one two three", "É é", "x " * 3000]
    for _ in range(12):
        words = [rng.choice(vocabulary) for _ in range(150)]
        for _ in range(5):
            copy = list(words)
            copy[rng.randrange(150)] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    rows = [(i, t, "other") for i, t in enumerate(texts)] + [(7, texts[7], "other"), (None, texts[9], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = near_duplicates(docs).collect()
    prints = {slow_fingerprint(t) for t in texts}
    by_print = {}
    for value, root in slow_groups(prints, 4).items():
        by_print.setdefault(root, []).append(value)
    first = {}
    for members in by_print.values():
        smallest = min(i for i, t in enumerate(texts) if slow_fingerprint(t) in members)
        first |= dict.fromkeys(members, smallest)
    want = [(i, f"{slow_fingerprint(t):016x}", first[slow_fingerprint(t)]) for i, t, _ in rows]
    key = str
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)
    assert len({c for _, _, c in want}) < len(prints)


@pytest.mark.parametrize("group_limit", [8192, 3])
@pytest.mark.parametrize("max_bits", [0, 1, 4, 5])
def test_links_join_the_same_groups(spark, max_bits, group_limit):
    rng = random.Random(max_bits)
    values = set()
    for _ in range(15):
        centre = rng.getrandbits(64)
        for _ in range(12):
            value = centre
            for _ in range(rng.randrange(5)):
                value ^= 1 << rng.randrange(64)
            values.add(value)
    values = sorted(map(signed, values))
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    roots = {r.node: r.root for r in components(fingerprint_links(prints, max_bits, group_limit), "a", "b").collect()}
    unsigned = [v % (1 << 64) for v in values]
    want = slow_groups(unsigned, max_bits)
    got = {v: roots.get(v, v) for v in values}
    pairs = {(want[v % (1 << 64)], got[v]) for v in values}
    assert len(pairs) == len(set(want.values())) == len(set(got.values()))


@pytest.mark.parametrize("max_bits", [1, 2, 3, 5])
def test_crowded_keys_lose_no_link(spark, max_bits):
    """With no room for groups, every link comes from the balls around fingerprints."""
    rng = random.Random(max_bits)
    values = sorted({signed(rng.getrandbits(64) & 0x0101_0101_0101_0101 * (1 + 2 * (max_bits > 3))) for _ in range(25)})
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long").coalesce(2)
    links = fingerprint_links(prints, max_bits, group_limit=0).collect()
    assert all(((r.a ^ r.b) % (1 << 64)).bit_count() <= max_bits for r in links)
    roots = {r.node: r.root for r in components(spark.createDataFrame([(r.a, r.b) for r in links], "a long, b long"), "a", "b").collect()}
    want = slow_groups([v % (1 << 64) for v in values], max_bits)
    pairs = {(want[v % (1 << 64)], roots.get(v, v)) for v in values}
    assert len(pairs) == len(set(want.values())) == len({root for _, root in pairs})


def test_no_rows(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
