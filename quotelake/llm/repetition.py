"""Quality rules from repetition: how much of a text repeats itself.

Words are hashed once per text; rolling hashes over them, updated from each
n-gram length to the next with numpy, find the n-grams that occur again. The
measure is the share of characters inside repeated n-grams and repeated
lines. The limits are the published repetition limits for web text (Rae et
al., 2021, "Scaling Language Models", table A1).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type

SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\v\f\r"
CONTINUATION = bytes(range(0x80, 0xC0))

# Largest share of characters in later occurrences of the most frequent n-gram.
TOP_NGRAM_LIMITS = {2: 0.20, 3: 0.18, 4: 0.16}
# Largest share of characters inside n-grams that occurred before.
REPEATED_NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
# Largest share of characters in lines that occurred before.
REPEATED_LINES_LIMIT = 0.20

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

RESULT = (
    T.StructType()
    .add("n_words", "long")
    .add("word_chars", "long")
    .add("n_symbols", "long")
    .add("n_dup_lines", "long")
    .add("n_repeat_words", "long")
    .add("worst_excess", "double")
    .add("base_failed", "boolean")
    .add("kept", "boolean")
)


def _chars(text: bytes) -> int:
    """Code points of UTF-8 text outside ASCII white space."""
    return len(text.translate(None, BLANKS + CONTINUATION))


def _covered(starts: np.ndarray, n: int, size: int) -> np.ndarray:
    """Mask of the ``size`` words inside the n-grams flagged by ``starts``."""
    edges = np.zeros(size + 1, np.int32)
    edges[: len(starts)] += starts
    edges[n : n + len(starts)] -= starts
    return np.cumsum(edges[:-1]) > 0


def _most_frequent(grams: np.ndarray, ordered: np.ndarray) -> tuple[np.ndarray, int]:
    """Where the most frequent n-grams start, all of them if some are equally
    frequent, and their count. ``ordered`` has the same n-grams sorted."""
    edges = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1], [True])))
    counts = np.diff(edges)
    best = counts.max()
    values = ordered[edges[:-1][counts == best]]
    if len(values) == 1:
        return np.argmax(grams == values[0], keepdims=True), int(best)
    at = np.minimum(np.searchsorted(values, grams), len(values) - 1)
    return np.flatnonzero(values[at] == grams), int(best)


def _repeated(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Masks of the n-grams found twice or more, and of those found before."""
    _, first, group, counts = np.unique(grams, return_index=True, return_inverse=True, return_counts=True)
    before = np.ones(len(grams), bool)
    before[first] = False
    return counts[group] > 1, before


def measure(text: bytes | None) -> dict:
    """Counts and verdict for one UTF-8 text; null counts as empty."""
    text = text or b""
    words = text.split()
    lines = [x for x in text.split(b"\n") if x.strip()]
    chars = _chars(text)
    distinct = set(lines)
    repeated_lines = len(lines) - len(distinct)
    excess = [0.0]
    if repeated_lines:
        kept_chars = sum(map(_chars, distinct))
        excess.append((chars - kept_chars) / chars / REPEATED_LINES_LIMIT)
    repeat_words = 0
    if len(words) > 1:
        # The process's own hash: compared within this text only.
        hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
        grams, sizes = hashes, None
        for n in range(2, max(REPEATED_NGRAM_LIMITS) + 1):
            if n > len(words):
                break
            grams = grams[:-1] * _MULTIPLIER + hashes[n - 1 :]
            ordered = np.sort(grams)
            if not (ordered[1:] == ordered[:-1]).any():
                break  # longer n-grams are distinct too
            if sizes is None:
                sizes = np.fromiter((len(w.translate(None, CONTINUATION)) for w in words), np.int64, len(words))
                ends = np.concatenate(([0], np.cumsum(sizes)))
            if n in TOP_NGRAM_LIMITS:
                starts, count = _most_frequent(grams, ordered)
                # Of equally frequent ones, the one with most characters counts.
                inside = (count - 1) * int((ends[starts + n] - ends[starts]).max())
                excess.append(inside / chars / TOP_NGRAM_LIMITS[n])
            if n in REPEATED_NGRAM_LIMITS:
                twice, before = _repeated(grams)
                if n == REPEAT_WINDOW:
                    repeat_words = int(_covered(twice, n, len(words)).sum())
                inside = int(sizes[_covered(before, n, len(words))].sum())
                excess.append(inside / chars / REPEATED_NGRAM_LIMITS[n])
    failed = len(words) < MIN_WORDS or 100 * repeat_words > MAX_REPEAT_PERCENT * len(words)
    return {
        "n_words": len(words),
        "word_chars": chars,
        "n_symbols": len(text) - len(text.translate(None, SYMBOLS)),
        "n_dup_lines": repeated_lines,
        "n_repeat_words": repeat_words,
        "worst_excess": max(excess),
        "base_failed": failed,
        "kept": not failed and max(excess) <= 1.0,
    }


@arrow_udf(RESULT)
def _measure(texts: pa.Array) -> pa.Array:
    return pa.array([measure(x.as_py()) for x in texts], to_arrow_type(RESULT))


def repetition(text: str | Column) -> Column:
    """Struct of repetition counts and the verdict for a text column.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in 5-word windows found twice or more),
    ``worst_excess`` (the largest measured share over its limit),
    ``base_failed`` (under 10 words, or over 20 % of words in repeated
    windows) and ``kept`` (neither that nor any share over its limit).
    A null or empty text has zero counts and is not kept.
    """
    col = F.col(text) if isinstance(text, str) else text
    return _measure(col.cast("binary"))
