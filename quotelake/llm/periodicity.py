"""Periodic runs: stretches of a text that repeat the same few words over and over.

A run with period ``q`` has equal words ``q`` apart. Between words that far apart
a run of four periods has ``3 * q`` equal pairs in a row, so one of them lies on
the grid of every ``3 * q``-th word: for all periods together that is a harmonic
number of grid points for each word. Around each grid pair, the longest common
extension (LCE) to the right and to the left gives the whole run.

Extensions are looked up, not compared word by word (Puglisi and Turpin, 2008,
"Space-time tradeoffs for longest-common-prefix array computation"): only
suffixes that start on a difference cover are sorted. Any two places reach the
cover together after less than ``MODULUS`` words, and from there the least common
prefix between the two in sorted order answers, from a sparse table.

A text is one row and is searched whole. Texts are searched together, up to
``WORDS_AT_ONCE`` words or one longer text, with words of their own each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type

# Every difference modulo 13 is one between two members of the cover.
MODULUS = 13
COVER = np.array([0, 1, 3, 9])

LEAST_PERIODS = 4
LEAST_WORDS = 6
WORDS_AT_ONCE = 1 << 17
POINTS_AT_ONCE = 1 << 20

RESULT = (
    T.StructType()
    .add("n_words", "long")
    .add("runs", T.ArrayType(T.StructType().add("start", "long").add("length", "long").add("period", "long")))
    .add("collapsed", "string")
)

# Place in the cover of each remainder, or -1; and words from one place to where
# it and another one reach the cover together, by remainder and difference.
_MEMBER = np.full(MODULUS, -1)
_MEMBER[COVER] = np.arange(len(COVER))
_TO_COVER = np.array(
    [
        [next(d for d in range(MODULUS) if _MEMBER[(i + d) % MODULUS] >= 0 <= _MEMBER[(i + apart + d) % MODULUS]) for apart in range(MODULUS)]
        for i in range(MODULUS)
    ]
)


class Extensions:
    """Answers how many words from two places of a sequence on are equal."""

    def __init__(self, words: np.ndarray):
        """``words`` are numbers from 0 on."""
        distinct = int(words.max(initial=0)) + 1
        # Words that occur once end every comparison before the end.
        ends = np.arange(distinct, distinct + 2 * MODULUS)
        self.words = np.concatenate([words, ends])
        rounds = len(words) // MODULUS + 1
        self.places = (np.arange(rounds)[:, None] * MODULUS + COVER).ravel()
        self.rank, steps = self._sorted(distinct + len(ends))
        self._least = self._sparse_table(np.argsort(self.rank), steps)

    def _at(self, places: np.ndarray) -> np.ndarray:
        """Numbers of places on the cover."""
        return places // MODULUS * len(COVER) + _MEMBER[places % MODULUS]

    def _sorted(self, distinct: int) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
        """Rank of every cover suffix, and (words, ranks by so many first words).

        Ranks by a few words are refined where suffixes are still equal, by more
        words up to the modulus, then by doubling: the suffix that many words on
        is on the cover too, and has a rank.
        """
        packed = 63 // distinct.bit_length()
        rank = np.zeros(len(self.places), np.int64)
        tied, known, steps = np.arange(len(rank)), 0, []
        while len(tied):
            if known < MODULUS:
                more = min(packed, MODULUS - known)
                key = np.zeros(len(tied), np.int64)
                for k in range(known, known + more):
                    key = key * distinct + self.words[self.places[tied] + k]
            else:
                steps.append((known, rank.copy()))
                more, key = known, rank[self._at(self.places[tied] + known)]
            old = rank[tied]
            order = np.lexsort((key, old)) if known else np.argsort(key, kind="stable")
            tied, old, key = tied[order], old[order], key[order]
            first = np.concatenate(([True], old[1:] != old[:-1]))
            new = first | np.concatenate(([True], key[1:] != key[:-1]))
            at = np.arange(len(tied))
            # A group's rank is that of its first member.
            rank[tied] = old + np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(first, at, 0))
            alone = new & np.append(new[1:], True)
            tied, known = tied[~alone], known + more
        return rank, steps

    def _sparse_table(self, order: np.ndarray, steps: list[tuple[int, np.ndarray]]) -> list[np.ndarray]:
        """Least common prefix of neighbours in sorted order, over 1, 2, 4, ... of them."""
        left, right = self.places[order[:-1]].copy(), self.places[order[1:]].copy()
        common = np.zeros(len(left), np.int64)
        # By falling numbers of words: where they are equal, go on behind them.
        for words, rank in reversed(steps):
            equal = np.flatnonzero(rank[self._at(left)] == rank[self._at(right)])
            for x in (left, right, common):
                x[equal] += words
        self._compare(left, right, common, np.full(len(left), MODULUS))
        table = [np.append(0, common)]
        while 2 << (len(table) - 1) <= len(table[0]):
            half = 1 << (len(table) - 1)
            table.append(np.minimum(table[-1][:-half], table[-1][half:]))
        return table

    def _compare(self, left: np.ndarray, right: np.ndarray, common: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Add up to ``most`` equal words to ``common``; returns which had so many."""
        going = np.arange(len(left))
        done = [going[most == 0]]
        going = going[most > 0]
        for k in range(MODULUS):
            going = going[self.words[left[going] + k] == self.words[right[going] + k]]
            if not len(going):
                break
            common[going] += 1
            full = most[going] == k + 1
            done.append(going[full])
            going = going[~full]
        return np.concatenate(done)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Equal words from each pair of different places on."""
        common = np.zeros(len(left), np.int64)
        ahead = _TO_COVER[left % MODULUS, (right - left) % MODULUS]
        on = self._compare(left, right, common, ahead)
        a, b = (self.rank[self._at(x[on] + ahead[on])] for x in (left, right))
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        size = np.frexp((high - low).astype(float))[1] - 1
        for k in np.unique(size):
            of = np.flatnonzero(size == k)
            common[on[of]] += np.minimum(self._least[k][low[of]], self._least[k][high[of] - (1 << k)])
        return common


def _grid(starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place, period) of the grid points of all texts, in blocks."""
    periods = sizes // LEAST_PERIODS
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    step = (LEAST_PERIODS - 1) * period
    points = -(-(sizes[text] - period) // step)
    block = np.cumsum(points) // POINTS_AT_ONCE
    for of in np.split(np.arange(len(text)), np.flatnonzero(np.diff(block)) + 1):
        count = points[of]
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        yield np.repeat(starts[text[of]], count) + nth * np.repeat(step[of], count), np.repeat(period[of], count)


def find_runs(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """(first place, end, period) of every run, ordered by place, then period.

    ``words`` numbers the words of several texts, none of which shares a number
    with another; a text has ``sizes`` words from ``starts`` on.
    """
    found = []
    ahead = back = None
    for place, period in _grid(starts, sizes):
        equal = words[place] == words[place + period]
        place, period = place[equal], period[equal]
        if not len(place):
            continue
        if ahead is None:
            ahead, back = Extensions(words), Extensions(words[::-1])
        end = place + period + ahead(place, place + period)
        mirrored = len(words) - place
        first = place - back(mirrored, mirrored - period)
        long = end - first >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.append(np.stack([first[long], end[long], period[long]], axis=1))
    runs = np.concatenate(found) if found else np.empty((0, 3), np.int64)
    # A run has its multiples as periods too: the least one counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _searched(texts: list[list[bytes]]) -> Iterator[dict]:
    """The result for each text of a group searched together."""
    sizes = np.array([len(words) for words in texts], np.int64)
    starts, numbers, known = np.cumsum(sizes) - sizes, [], 0
    for words in texts:
        own = {word: known + k for k, word in enumerate(dict.fromkeys(words))}
        numbers.append(np.fromiter(map(own.__getitem__, words), np.int64, len(words)))
        known += len(own)
    runs = find_runs(np.concatenate(numbers), starts, sizes)
    edges = np.searchsorted(runs[:, 0], np.append(starts, sizes.sum()))
    for k, words in enumerate(texts):
        own = runs[edges[k] : edges[k + 1]] - [starts[k], starts[k], 0]
        if len(own):
            cover = np.zeros(len(words) + 1, np.int64)
            np.add.at(cover, own[:, 0] + own[:, 2], 1)
            np.add.at(cover, own[:, 1], -1)
            words = [word for word, over in zip(words, np.cumsum(cover[:-1]), strict=True) if not over]
        yield {
            "n_words": int(sizes[k]),
            "runs": [{"start": a, "length": b - a, "period": q} for a, b, q in own.tolist()],
            "collapsed": b" ".join(words).decode(),
        }


def periodic_runs(texts: list[bytes | None]) -> Iterator[dict]:
    """Runs of each UTF-8 text, in order."""
    group, held = [], 0
    for text in texts:
        words = (text or b"").split()
        if group and held + len(words) > WORDS_AT_ONCE:
            yield from _searched(group)
            group, held = [], 0
        group.append(words)
        held += len(words)
    if group:
        yield from _searched(group)


@arrow_udf(RESULT)
def _runs(texts: pa.Array) -> pa.Array:
    return pa.array(periodic_runs(texts.to_pylist()), to_arrow_type(RESULT))


def collapsed_runs(text: str | Column) -> Column:
    """Struct of a text's periodic runs, and the text without their repetitions.

    A run is a stretch of words with smallest period ``q`` (words ``q`` apart are
    equal) and at least ``max(6, 4 * q)`` words that no neighbouring word extends.
    ``runs`` has the ``start`` (word number from 0), ``length`` and ``period`` of all
    of them, by start, then period. ``collapsed`` has the words, joined by one space,
    without those that lie in a run behind its first period. ``n_words`` counts all
    words. A null or empty text has no words and no runs.
    """
    col = F.col(text) if isinstance(text, str) else text
    return _runs(col.cast("binary"))
