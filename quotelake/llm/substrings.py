"""Repeated passages: seeds from winnowed anchors, extended both ways.

A passage counts as repeated when a window of so many words starts earlier in
the corpus too. In every window the word group with the least hash is its
anchor, so equal windows have equal anchors, and one anchor serves a run of
neighbouring windows. Documents meet on their anchors:

* runs that agree in all their words are settled at once, all but the first
  being repeats;
* where runs around one anchor differ, the match is extended left and right
  from it window by window, for one run of each kind.

Windows that touch are joined to maximal repeats. Repeats seen within a batch
are settled before anything is shuffled, so a passage in a third of all
documents sends a row for each batch, not for each document. An anchor that
frequent in ever different surroundings sends two rows for each batch: they show
that its runs differ, and the others are extended without meeting.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type

from quotelake.llm.recent import Recent
from quotelake.session import saved

ANCHOR_WORDS = 8
# Different runs around one anchor that a batch sends to meet others. If it has more,
# two show that they differ.
MEETING_RUNS = 64
WITNESSES = 2
# Documents without an id are numbered from here, by their text's hash.
UNNAMED = 1 << 62
# Odd numbers, so that every word keeps its weight in sums modulo 2**64.
_FACTORS = tuple(np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))

PLACES = "key long, digest long, doc long, start long, windows long, settled boolean, unsure boolean"
_PLACES = pa.schema(
    [(name, pa.int64()) for name in ("key", "digest", "doc", "start", "windows")] + [("settled", pa.bool_()), ("unsure", pa.bool_())]
)

_word_hashes = Recent(xxhash.xxh64_intdigest)


def _scattered(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _rolling(hashes: np.ndarray, n: int, factor: np.uint64) -> np.ndarray:
    """Polynomial hash of every ``n`` consecutive values, by doubling."""
    done, total, power = 0, None, hashes
    size, weight = 1, factor
    while True:
        if n & size:
            total = power if total is None else total[: len(hashes) - done - size + 1] * weight + power[done:]
            done += size
        if done == n:
            return total
        power = power[:-size] * weight + power[size:]
        size, weight = 2 * size, weight * weight


def hashed_words(text: bytes) -> np.ndarray:
    words = text.split()
    return np.fromiter(map(_word_hashes.__getitem__, words), np.uint64, len(words))


def anchored_runs(hashes: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """(anchor, digest, first window, number of windows) of each run of windows
    with one anchor; the digest covers all words of the run."""
    groups = _scattered(_rolling(hashes, ANCHOR_WORDS, _FACTORS[0]))
    choice = np.lib.stride_tricks.sliding_window_view(groups, window - ANCHOR_WORDS + 1).argmin(axis=1)
    anchors = choice + np.arange(len(choice))
    starts = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
    counts = np.diff(np.append(starts, len(anchors)))
    # A run is shorter than a window, so its outer windows cover it.
    whole = _rolling(hashes, window, _FACTORS[1])
    digest = _scattered(whole[starts] + counts.astype(np.uint64)) + whole[starts + counts - 1] * _FACTORS[2]
    return groups[anchors[starts]], digest, starts, counts


def _batch(rows: list[tuple[int, tuple[np.ndarray, ...]]]) -> pa.RecordBatch:
    """Places of one batch. Those that repeat an earlier one in it are settled;
    of the others, those of a key with more than ``MEETING_RUNS`` are unsure, all but two.
    Both are scattered over the keys, since nothing needs to meet them."""
    if not rows:
        return pa.RecordBatch.from_pylist([], _PLACES)
    doc = np.concatenate([np.full(len(x[0]), i, np.int64) for i, x in rows])
    key, digest, start, windows = (np.concatenate([x[k] for _, x in rows]) for k in range(4))
    order = np.lexsort((start, doc, digest, key))
    key, digest, doc, start, windows = (x[order] for x in (key, digest, doc, start, windows))
    new = np.concatenate(([True], (key[1:] != key[:-1]) | (digest[1:] != digest[:-1])))
    heads, group = np.flatnonzero(new), np.cumsum(new) - 1
    first = heads[group]
    settled = (doc != doc[first]) | (start != start[first])
    first_of_key, end_of_key = (np.searchsorted(key[heads], key[heads], side) for side in ("left", "right"))
    crowded = end_of_key - first_of_key > MEETING_RUNS
    unsure = (crowded & (np.arange(len(heads)) - first_of_key >= WITNESSES))[group] & ~settled
    alone = _scattered(doc.view(np.uint64) * _FACTORS[0] + start.astype(np.uint64) * _FACTORS[1] + digest)
    key = np.where(settled | unsure, alone, key)
    columns = [key.view(np.int64), digest.view(np.int64), doc, start, windows, settled, unsure]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], schema=_PLACES)


def _runs(window: int):
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc"].to_pylist(), batch["text"], strict=True):
                hashes = hashed_words(text.as_py())
                if len(hashes) >= window:
                    rows.append((doc, anchored_runs(hashes, window)))
            yield _batch(rows)

    return runs


def _windows(window: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, places in zip(batch["doc"].to_pylist(), batch["text"], batch["places"].to_pylist(), strict=True):
                hashes = hashed_words(text.as_py())
                at = np.unique(np.concatenate([np.arange(p["start"], p["start"] + p["windows"]) for p in places]))
                at = at[at <= len(hashes) - window]
                if len(at):
                    pair = [_scattered(_rolling(hashes, window, f)[at]) for f in _FACTORS[:2]]
                    rows.append((doc, (*pair, at, np.ones(len(at), np.int64))))
            yield _batch(rows)

    return windows


def _judged(places: DataFrame) -> DataFrame:
    """Adds ``repeated`` (the same words start earlier) and ``mixed`` (others
    have the key but not the digest)."""
    by_key = Window.partitionBy("key").orderBy("digest", "doc", "start")
    whole = by_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    same = Window.partitionBy("key", "digest").orderBy("doc", "start")
    return (
        places.withColumn("mixed", F.col("unsure") | (F.first("digest").over(whole) != F.last("digest").over(whole)))
        .withColumn("head", F.first(F.struct("doc", "start")).over(same))
        .withColumn("repeated", F.col("settled") | (F.col("head") < F.struct("doc", "start")))
        .drop("head")
    )


def _by_document(places: DataFrame) -> DataFrame:
    return places.groupBy(F.col("doc").alias("of")).agg(F.collect_list(F.struct("start", "windows")).alias("places"))


def repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """(of, places) for each document with windows that start earlier too.

    ``texts`` has ``doc``, an id without nulls, and ``text`` as binary. A place
    is a first window and the number of windows from there.
    """
    runs = _judged(texts.mapInArrow(_runs(window), PLACES)).where("repeated OR mixed")
    runs = saved(runs.select("doc", "start", "windows", "repeated"), "substring-runs")
    unsure = texts.join(_by_document(runs.where("NOT repeated")), F.col("doc") == F.col("of")).select("doc", "text", "places")
    extended = _judged(unsure.mapInArrow(_windows(window), PLACES))
    found = runs.where("repeated").select("doc", "start", "windows")
    return _by_document(found.unionByName(extended.where("repeated").select("doc", "start", "windows")))


def maximal_spans(places: list[dict] | None, window: int, n_words: int) -> list[tuple[int, int]]:
    """Join windows that touch or overlap into (first word, end) spans."""
    spans: list[tuple[int, int]] = []
    for start, end in sorted((p["start"], p["start"] + p["windows"] - 1 + window) for p in places or ()):
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(end, spans[-1][1])
        else:
            spans.append((start, end))
    return [(a, min(b, n_words)) for a, b in spans if a < n_words]


KEPT = (
    T.StructType()
    .add("n_words", "long")
    .add("n_removed", "long")
    .add("kept_text", "string")
    .add("repeats", T.ArrayType(T.StructType().add("start", "long").add("length", "long")))
)


def _kept(text: Column, places: Column, window: int) -> Column:
    @arrow_udf(KEPT)
    def kept(texts: pa.Array, marks: pa.Array) -> pa.Array:
        out = []
        for text, places in zip(texts, marks.to_pylist(), strict=True):
            words = text.as_py().split()
            n, spans = len(words), maximal_spans(places, window, len(words))
            for start, end in reversed(spans):
                del words[start:end]
            out.append(
                {
                    "n_words": n,
                    "n_removed": n - len(words),
                    "kept_text": b" ".join(words).decode(),
                    "repeats": [{"start": a, "length": b - a} for a, b in spans],
                }
            )
        return pa.array(out, to_arrow_type(KEPT))

    return kept(text, places)


def remove_repeats(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 20
) -> DataFrame:
    """Remove every word inside a window of words that also starts earlier.

    Earlier means under a smaller id, or further up in the same document;
    windows are judged on the texts as given. Returns one row per input row:
    ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (remaining words
    joined by one blank) and ``repeats`` (maximal repeated spans: first word and
    length). Null and empty texts have no words. Rows with one id are one
    document at the same places: they don't repeat each other, and lose the
    words at places that are repeats in any of them. Texts without an id are
    documents of their own, equal ones being one document; they come after ids
    below ``UNNAMED``, in an order of their own.
    """
    if window <= ANCHOR_WORDS:
        raise ValueError(f"a window must have more than {ANCHOR_WORDS} words")
    number, text = F.col(id_column).cast("long"), F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    unnamed = F.shiftrightunsigned(F.xxhash64(text), 2).bitwiseOR(F.lit(UNNAMED))
    texts = docs.select(number.alias("doc_id"), F.coalesce(number, unnamed).alias("doc"), text.alias("text"))
    places = repeated_windows(texts.select("doc", "text"), window)
    marked = texts.join(places, F.col("doc") == F.col("of"), "left")
    return marked.select("doc_id", _kept(F.col("text"), F.col("places"), window).alias("kept")).select("doc_id", "kept.*")

