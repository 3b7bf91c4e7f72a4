"""Repeated passages against a brute-force version over all windows."""

from __future__ import annotations

import random

from quotelake.llm.substrings import _batch, anchored_runs, hashed_words, remove_repeats


def slow_removal(docs, window):
    """doc_id -> kept words; a window goes if it was seen at an earlier place."""
    seen, out = set(), {}
    for doc, text in sorted(docs, key=lambda r: (r[0] is None, r[0])):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if key in seen:
                gone.update(range(i, i + window))
            seen.add(key)
        out[doc] = (len(words), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    return out


def test_matches_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(40)] + ["É", "字", "a b"]
    passages = [[rng.choice(words) for _ in range(rng.randrange(15, 70))] for _ in range(8)]
    docs = [(0, None), (1, ""), (2, " \n\t"), (3, "la " * 500), (4, "la " * 19), (5, "la " * 20), (None, "la " * 25)]
    for i in range(6, 90):
        text = []
        for _ in range(rng.randrange(1, 8)):
            passage = list(rng.choice(passages))
            if rng.random() < 0.4:
                passage[rng.randrange(len(passage))] = rng.choice(words)
            text += [rng.choice(words) for _ in range(rng.randrange(12))] + passage
        docs.append((i, " ".join(text)))
    docs += [(90, docs[20][1]), (91, docs[20][1])]
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, places string").repartition(5)
    for window in (20, 9):
        got = {r.doc_id: (r.n_words, r.kept_text) for r in remove_repeats(table, window=window).collect()}
        assert got == slow_removal(docs, window)


def test_rows_with_one_id_do_not_repeat_each_other(spark):
    text = " ".join(map(str, range(50)))
    table = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string").repartition(3)
    got = sorted((r.doc_id, r.n_removed) for r in remove_repeats(table).collect())
    assert got == [(1, 0), (1, 0), (2, 50)]


def test_frequent_words_in_different_surroundings(spark):
    rng = random.Random(8)
    phrase = " ".join(f"shared{i}" for i in range(18))
    sides = [[" ".join(str(rng.randrange(10**6)) for _ in range(10)) for _ in range(3)] for _ in range(2)]
    docs = [(i, f"{rng.choice(sides[0])} {phrase} {rng.choice(sides[1])} {i}") for i in range(120)]
    for i in range(120, 700):
        before, after = ([str(rng.randrange(10**6)) for _ in range(15)] for _ in range(2))
        docs.append((i, " ".join([*before, phrase, *after])))
    docs += [(i, docs[i - 500][1]) for i in range(700, 800)]
    batch = _batch([(i, anchored_runs(hashed_words(text.encode()), 20)) for i, text in docs])
    assert any(batch["unsure"].to_pylist())
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(2)
    got = {r.doc_id: (r.n_words, r.kept_text) for r in remove_repeats(table).collect()}
    assert got == slow_removal(docs, 20)


def test_texts_without_id_are_judged_each_for_itself(spark):
    texts = [" ".join(f"{name}{i}" for i in range(50)) for name in "abc"]
    docs = [(1, texts[0]), (None, texts[0]), (None, texts[1]), (None, texts[1]), (None, texts[2]), (None, None)]
    got = remove_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    kept = sorted((r.doc_id or 0, r.kept_text) for r in got)
    assert kept == sorted([(1, texts[0]), (0, ""), (0, texts[1]), (0, texts[1]), (0, texts[2]), (0, "")])


def test_no_rows(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
