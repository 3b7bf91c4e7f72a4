"""Packing documents into training sequences by best-fit decreasing.

Documents are tokenized and cut into full windows and one remainder. The
pieces are dealt by hash into shards of bounded size, and each shard packs
its own, longest first: a segment tree over the remaining capacities finds the
open window that a piece fills most tightly, or a new one is opened.
"""

from __future__ import annotations

import os
import zlib
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from quotelake.llm.recent import Recent
from quotelake.session import saved

PIECES = T.ArrayType(
    T.StructType().add("start", "long").add("length", "long").add("ids_crc32", "long").add("doc_tokens", "long")
)
PIECES_PER_SHARD = 50_000


# Letters up to here are single characters in every normal form and, but for
# the dotted capital I, in lower case.
LAST_PLAIN_LETTER = "\u024f"


def _plain(word: str) -> bool:
    return word.isalpha() and max(word) <= LAST_PLAIN_LETTER and "\u0130" not in word


class WordTokenizer:
    """Token ids of whole texts from a vocabulary that ignores white space and case.

    Such a vocabulary never joins characters across white space, so words are
    encoded one by one with the library and recent ones remembered. Ids are
    little-endian unsigned 32-bit numbers.
    """

    def __init__(self, file: str):
        self.tokenizer = Tokenizer.from_file(file)
        self.words = Recent(self._encode)
        if self._whole("Two words.\n") != self._whole("two") + self._whole("words") + self._whole("."):
            raise ValueError("the vocabulary keeps white space or case")
        # How the vocabulary spells each letter, for words of plain letters.
        letters = filter(str.isalpha, map(chr, range(ord(LAST_PLAIN_LETTER) + 1)))
        spell = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.spelling = {ord(c): "".join(piece for piece, _ in spell(c)) for c in letters}

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _encode(self, word: bytes) -> bytes:
        text = word.decode()
        if text[-1] in ".," and _plain(text[:-1]):
            return self.words[word[:-1]] + self.words[word[-1:]]
        if not _plain(text):
            return self._whole(text)
        lower = text.lower()
        if lower != text:
            return self.words[lower.encode()]
        tokens = self.tokenizer.model.tokenize(text.translate(self.spelling))
        return array("I", [t.id for t in tokens]).tobytes()

    def ids(self, text: bytes) -> bytes:
        return b"".join(map(self.words.__getitem__, text.split()))


@lru_cache(maxsize=2)
def _tokenizer(file: str) -> WordTokenizer:
    return WordTokenizer(file)


def cut(ids: bytes, window: int) -> list[dict]:
    """Full windows of ``ids`` and the remainder, with their checksums."""
    step = 4 * window
    return [
        {
            "start": at // 4,
            "length": min(step, len(ids) - at) // 4,
            "ids_crc32": zlib.crc32(ids[at : at + step]),
            "doc_tokens": len(ids) // 4,
        }
        for at in range(0, len(ids), step)
    ]


def token_pieces(text: str | Column, tokenizer_file: str, window: int, end_id: int) -> Column:
    """Array of the pieces of each text, its ids followed by ``end_id``."""
    end = array("I", [end_id]).tobytes()

    @arrow_udf(PIECES)
    def pieces(texts: pa.Array) -> pa.Array:
        file = tokenizer_file if os.path.exists(tokenizer_file) else SparkFiles.get(tokenizer_file)
        tokenizer = _tokenizer(file)
        return pa.array([cut(tokenizer.ids(x.as_py() or b"") + end, window) for x in texts], to_arrow_type(PIECES))

    return pieces((F.col(text) if isinstance(text, str) else text).cast("binary"))


class OpenWindows:
    """Open windows by remaining capacity, in a segment tree.

    A leaf stands for a capacity and holds the windows that have it; an inner
    node tells whether any leaf below it holds one.
    """

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.used = bytearray(2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, capacity: int, window: int) -> None:
        self.windows[capacity].append(window)
        node = capacity + self.leaves
        while node and not self.used[node]:
            self.used[node] = 1
            node >>= 1

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return (capacity, window) of least capacity >= length."""
        used, node = self.used, length + self.leaves
        while not used[node]:
            while node & 1:  # a right child: nothing more to its right here
                node >>= 1
                if node <= 1:
                    return None
            node += 1
        while node < self.leaves:
            node *= 2
            node += not used[node]
        capacity = node - self.leaves
        window = self.windows[capacity].pop()
        if not self.windows[capacity]:
            used[node] = 0
            while node > 1 and not used[node ^ 1]:
                node >>= 1
                used[node] = 0
        return capacity, window


def best_fit(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset for pieces given longest first."""
    opened, free = 0, OpenWindows(window)
    numbers, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i, length in enumerate(lengths.tolist()):
        found = free.take_tightest(length) if length < window else None
        if found is None:
            found = window, opened
            opened += 1
        capacity, number = found
        numbers[i], offsets[i] = number, window - capacity
        if capacity > length:
            free.add(capacity - length, number)
    return numbers, offsets


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = 2048,
    end_id: int = 1,
) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of the document
    before it), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and
    ``offset`` in that sequence. Every document, also a null or empty one, ends
    with ``end_id`` and so has at least one piece; repeated rows are packed
    each for itself. Pieces of one document may lie in different sequences.
    """
    pieces = saved(
        docs.select(
            F.col(id_column).alias("doc_id"),
            F.inline(token_pieces(text_column, tokenizer_file, window, end_id)),
        ),
        "pack-pieces",
    )
    shards = max(1, -(-pieces.count() // PIECES_PER_SHARD))
    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(shards)))
    result = T.StructType([*pieces.schema.fields, *T.StructType().add("sequence_id", "long").add("offset", "long")])

    def pack(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
        numbers, offsets = best_fit(shard["length"].to_numpy(), window)
        ids = numbers * shards + shard["shard"][0].as_py()
        return shard.drop(["shard"]).append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offsets))

    return dealt.groupBy("shard").applyInArrow(pack, result)
