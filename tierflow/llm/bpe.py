"""Byte-level BPE: text to token ids and back, for a vocabulary file of the ``tokenizers`` format.

A text is cut into short words by the vocabulary's split rule. Each word holds its parts
and the merge ranks of neighbouring parts in two small contiguous arrays; the lowest rank
is found by a scan, the boundary there deleted and the ranks beside it refreshed. The new
words of a batch stand below each other in a matrix and take these steps together. Words
recur, so their ids are remembered, up to a bound.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.words import slices

NEVER = 1 << 60
LONG_WORD = 48
REMEMBERED = 150_000

# The split rule of byte-level vocabularies, with white space as Unicode defines it.
WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, vocabulary: bytes) -> None:
        content = json.loads(vocabulary)
        vocab, letters = content["model"]["vocab"], byte_letters()
        self.special = {x["content"]: x["id"] for x in content["added_tokens"]}
        self.of_byte = [vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])]
        pairs = [x.split(" ") if isinstance(x, str) else x for x in content["model"]["merges"]]
        self.merged = [vocab[a + b] for a, b in pairs]
        self.ranks = {vocab[a] << 32 | vocab[b]: i for i, (a, b) in reversed(list(enumerate(pairs)))}
        self.bytes = [b""] * (1 + max(*vocab.values(), *self.special.values(), 0))
        for token, i in vocab.items():
            self.bytes[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            self.bytes[i] = token.encode()
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        order = sorted(self.ranks)
        self.keys = np.array(order, np.int64)
        self.key_ranks = np.array([self.ranks[k] for k in order])
        self.merged_ids, self.byte_ids = np.array(self.merged), np.array(self.of_byte)
        self.words = {token: (i,) for token, i in self.special.items()}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge ranks of neighbouring parts; ``NEVER`` where they don't merge."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.key_ranks[at], NEVER)

    def encode_words(self, words: list[str]) -> None:
        """Work out and remember the ids of new words."""
        coded = sorted(((len(b := w.encode()), w, b) for w in words), key=lambda x: x[0])
        while coded and coded[-1][0] > LONG_WORD:
            _, word, raw = coded.pop()
            self.words[word] = self._encode_long([self.of_byte[b] for b in raw])
        for at in range(0, len(coded), 4096):
            self._encode_matrix(coded[at : at + 4096])

    def _encode_matrix(self, coded: list[tuple[int, str, bytes]]) -> None:
        width = max(coded[-1][0], 2)
        raw = np.frombuffer(b"".join(b.ljust(width, b"\0") for _, _, b in coded), np.uint8).reshape(-1, width)
        sizes = np.array([n for n, _, _ in coded])
        parts = np.where(np.arange(width) < sizes[:, None], self.byte_ids[raw], -1)
        ranks = self._rank(parts[:, :-1], parts[:, 1:])
        rows = np.arange(len(coded))
        while len(rows):
            low = ranks.argmin(1)
            lowest = ranks[np.arange(len(rows)), low]
            done = lowest == NEVER
            for row, ids in zip(rows[done].tolist(), parts[done].tolist(), strict=True):
                self.words[coded[row][1]] = tuple(ids[: ids.index(-1)] if ids[-1] == -1 else ids)
            rows, parts, ranks, low, lowest = (x[~done] for x in (rows, parts, ranks, low, lowest))
            each, width = np.arange(len(rows)), parts.shape[1] - 1
            parts[each, low] = self.merged_ids[lowest]
            if width < 2:
                for row, part in zip(rows.tolist(), parts[:, 0].tolist(), strict=True):
                    self.words[coded[row][1]] = (part,)
                return
            columns = np.arange(width)
            parts = np.take_along_axis(parts, columns + (columns > low[:, None]), 1)
            ranks = np.take_along_axis(ranks, columns[:-1] + (columns[:-1] >= low[:, None]), 1)
            for left in (low - 1, low):
                there = np.flatnonzero((left >= 0) & (left < width - 1))
                at = left[there]
                ranks[there, at] = self._rank(parts[there, at], parts[there, at + 1])

    def _encode_long(self, parts: list[int]) -> tuple[int, ...]:
        """The same merges through a heap: a scan of a very long word would take quadratic time."""
        after, before = [*range(1, len(parts)), -1], [*range(-1, len(parts) - 1)]
        queue: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] >= 0:
                a, b = parts[i], parts[after[i]]
                if (low := self.ranks.get(a << 32 | b)) is not None:
                    heapq.heappush(queue, (low, i, a, b))

        for i in range(len(parts)):
            offer(i)
        while queue:
            low, i, a, b = heapq.heappop(queue)
            j = after[i]
            if parts[i] != a or j < 0 or parts[j] != b:
                continue
            parts[i], parts[j], after[i] = self.merged[low], -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            after[j] = -1
            offer(before[i])
            offer(i)
        return tuple(p for p in parts if p >= 0)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; null is empty. Special tokens in a text get their own ids."""
        if len(self.words) > REMEMBERED:
            self.words = {token: (i,) for token, i in self.special.items()}
        cut = []
        for text in texts:
            parts = self.cut.split(text or "") if self.cut else [text or ""]
            cut.append(list(chain.from_iterable([x] if x in self.special else WORD.findall(x) for x in parts)))
        self.encode_words(list(set().union(*cut).difference(self.words)))
        return [np.fromiter(chain.from_iterable(map(self.words.__getitem__, words)), np.int32) for words in cut]

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; bytes that form no character become U+FFFD."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode(errors="replace")


@lru_cache(maxsize=2)
def _loaded(vocabulary: bytes) -> ByteBpe:
    return ByteBpe(vocabulary)


class BpeColumns:
    """Column functions that encode and decode with one vocabulary file.

    The driver reads the file and shares it with the executors.
    """

    def __init__(self, spark: SparkSession, vocabulary_path: str) -> None:
        with open(vocabulary_path, "rb") as file:
            self.shared = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column) -> Column:
        """Token ids of a text column as ``array<int>``; null and empty texts give an empty array."""
        shared = self.shared

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            bpe = _loaded(shared.value)
            rows = []
            for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text", 1 << 20):
                rows += bpe.encode(part.column("text").to_pylist())
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in rows])]).astype(np.int32)
            return pa.ListArray.from_arrays(offsets, np.concatenate(rows) if rows else np.zeros(0, np.int32))

        return encode.asNondeterministic()(text)  # else each use of the ids would encode again

    def decode(self, ids: Column) -> Column:
        """The text of an ``array<int>`` column of token ids; null gives null."""
        shared = self.shared

        @F.arrow_udf("string")
        def decode(rows: pa.Array) -> pa.Array:
            bpe = _loaded(shared.value)
            return pa.array([bpe.decode(x.values.to_numpy()) if x.is_valid else None for x in rows], pa.string())

        return decode(ids)
