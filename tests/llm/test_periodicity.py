"""Periodic runs against a search that compares all words."""

from __future__ import annotations

import random

import numpy as np

from quotelake.llm.periodicity import Extensions, collapsed_runs, periodic_runs


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for q in range(1, len(words) // 4 + 1):
        at = 0
        while at + q < len(words):
            first = at
            while at + q < len(words) and words[at] == words[at + q]:
                at += 1
            length = at + q - first
            smaller = (all(words[k] == words[k + p] for k in range(first, first + length - p)) for p in range(1, q))
            if length >= max(6, 4 * q) and not any(smaller):
                found.append((first, length, q))
            at += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    over = {k for start, length, period in runs for k in range(start + period, start + length)}
    return " ".join(word for k, word in enumerate(words) if k not in over)


def check(texts: list[list[str]]) -> None:
    for words, found in zip(texts, periodic_runs([" ".join(words).encode() for words in texts]), strict=True):
        runs = [(r["start"], r["length"], r["period"]) for r in found["runs"]]
        assert runs == plain_runs(words)
        assert found["collapsed"] == collapsed(words, runs)
        assert found["n_words"] == len(words)


def test_random_texts_match_plain_search():
    draw = random.Random(5)
    for _ in range(400):
        texts = []
        for _ in range(draw.randint(1, 6)):
            words = draw.choices("abcdefgh"[: draw.choice([1, 2, 3, 8])], k=draw.choice([0, 1, 5, 6, 7, 30, 120]))
            if len(words) > 20:
                start, period = draw.randrange(len(words) // 2), draw.randint(1, len(words) // 5)
                for k in range(start, len(words)):
                    words[k] = words[start + (k - start) % period]
            texts.append(words)
        check(texts)


def test_extensions_match_plain_comparison():
    draw = np.random.default_rng(3)
    for distinct in (1, 2, 5):
        words = draw.integers(0, distinct, 300)
        left, right = draw.integers(0, 300, (2, 2000))
        left, right = left[left != right], right[left != right]
        want = []
        for a, b in zip(left.tolist(), right.tolist()):
            most = 300 - max(a, b)
            differ = np.flatnonzero(words[a : a + most] != words[b : b + most])
            want.append(differ[0] if len(differ) else most)
        assert Extensions(words)(left, right).tolist() == want


def test_very_long_texts():
    words = [f"w{k % 997}" for k in range(200_000)]
    (found,) = periodic_runs([" ".join(words).encode()])
    assert found["runs"] == [{"start": 0, "length": 200_000, "period": 997}]
    assert found["collapsed"] == " ".join(words[:997])


def test_column_with_odd_rows(spark):
    texts = ["a " * 6, "a " * 5, "", None, "   ", "é b " * 4]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").select(collapsed_runs("text").alias("r"))
    assert [(r.n_words, len(r.runs), r.collapsed) for (r,) in rows.collect()] == [
        (6, 1, "a"), (5, 0, "a a a a a"), (0, 0, ""), (0, 0, ""), (2, 0, "   "), (8, 1, "é b"),
    ]
    assert rows.limit(0).count() == 0
