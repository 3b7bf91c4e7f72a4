"""Token counts by byte-pair merging, without building token identifiers.

A text is cut where no vocabulary piece can reach across (before a word's
leading blank, and around line ends when the vocabulary has no longer piece
with one). Each part is counted on its own: its characters are linked in a
list, a heap gives the adjacent pair of lowest rank, and the count is the
number of starting symbols less the number of merges. Characters that the
vocabulary lacks count as one token for each UTF-8 byte.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from quotelake.llm.recent import Recent

BLANK = "▁"


def merged_length(part: str, ranks: dict[str, float]) -> int:
    """Tokens of ``part``: starting symbols less merges.

    ``ranks`` has a rank for each piece; the lowest-ranked adjacent pair is
    merged first, the leftmost of equals.
    """
    n = len(part)
    rank_of = ranks.get
    heap = []
    for i in range(n - 1):
        rank = rank_of(part[i : i + 2])
        if rank is not None:
            heap.append((rank, i, i + 1, i + 2))
    heapify(heap)
    end = list(range(1, n + 1))  # where the symbol starting here ends; 0 once merged away
    before = list(range(-1, n))  # where the symbol before it starts
    merges = 0
    while heap:
        _, left, right, stop = heappop(heap)
        if end[left] != right or end[right] != stop:
            continue  # one side has been merged meanwhile
        merges += 1
        end[left], end[right] = stop, 0
        before[stop] = left
        if stop < n:
            after = end[stop]
            rank = rank_of(part[left:after])
            if rank is not None:
                heappush(heap, (rank, left, stop, after))
        previous = before[left]
        if previous >= 0:
            rank = rank_of(part[previous:stop])
            if rank is not None:
                heappush(heap, (rank, previous, left, stop))
    if not part.isascii():
        # An unknown character never merges and counts once for each of its bytes.
        n += sum(len(c.encode()) - 1 for c in part if c not in ranks)
    return n - merges


class TokenCounter:
    """Counts tokens of whole texts; remembers the counts of recent parts."""

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        model = self.model
        ids = range(model.get_piece_size())
        if any(model.is_unused(i) for i in ids) or not any(model.is_byte(i) for i in ids):
            raise ValueError("the model must have byte pieces and no unused pieces")
        self.ranks = {
            model.id_to_piece(i): -model.get_score(i)
            for i in ids
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))
        }
        if any(re.search(f"[^{BLANK}]{BLANK}", piece) for piece in self.ranks):
            raise ValueError("a piece reaches across the start of a word")
        alone = "" if any("\n" in piece for piece in self.ranks if len(piece) > 1) else "\n"
        self.counts = Recent(lambda part: merged_length(part, self.ranks))
        self.parts = re.compile(f"{alone or '(?!)'}|{BLANK}+[^{BLANK}{alone}]*|[^{BLANK}{alone}]+").findall

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        return sum(map(self.counts.__getitem__, self.parts(self.model.normalize(text))))


@lru_cache(maxsize=2)
def _counter(model_file: str) -> TokenCounter:
    return TokenCounter(model_file)


def token_count(text: str | Column, model_file: str) -> Column:
    """Number of tokens of a text column under a byte-pair SentencePiece model.

    Equal to the length of the library's own encoding without begin, end or
    other added tokens. Null and empty texts have none. ``model_file`` is a
    path that every executor can open, or the name of a file given to
    ``SparkContext.addFile``.
    """

    @arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        path = model_file if os.path.exists(model_file) else SparkFiles.get(model_file)
        counter = _counter(path)
        return pa.array([counter.count(x.as_py()) for x in texts], pa.int64())

    return count(F.col(text) if isinstance(text, str) else text)
