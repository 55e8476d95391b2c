"""Which tokens of one vocabulary stand for which tokens of another, over a whole corpus.

Both tokenizers encode every text. Where a token of each ends at the same byte, the two
are linked, and a text falls into groups between such places. Of two linked tokens one is
the end of the other, so the vocabularies alone bound the pairs that can ever be linked.
These pairs get gapless numbers from a minimal perfect hash. Each task counts links in a
dense vector indexed by these numbers, vectors are added up in a tree, and a second pass
looks up the counts of each text's links.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.llm.perfect_hash import PerfectHash
from tierflow.llm.raw import raw_bytes, raw_slices
from tierflow.llm.scratch import Scratch

# The split rule of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
FAN_IN = 16
LONGS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


class Side(NamedTuple):
    """One vocabulary: the bytes of each id, their lengths, and the narrowest type for ids."""

    tokens: list[bytes]
    lengths: np.ndarray
    kind: np.dtype


def _side(tokens: list[bytes]) -> Side:
    return Side(tokens, np.array([len(x) for x in tokens]), np.min_scalar_type(len(tokens)))


class Alignment:
    """Two tokenizers, from the contents of a rank file and of a sentencepiece model."""

    def __init__(self, ranks: bytes, model: bytes) -> None:
        of_token = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.first = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=of_token, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        tokens = [b""] * (max(of_token.values()) + 1)
        for token, rank in of_token.items():
            tokens[rank] = token
        self.a, self.b = _side(tokens), _side([self._piece(i) for i in range(self.second.get_piece_size())])
        self.pairs = PerfectHash(self._possible_pairs())
        # Every id as text before each mark that can follow it.
        self.written = pa.array([f"{i}{mark}" for side in (self.a, self.b) for mark in ",|;" for i in range(len(side.tokens))], pa.large_string())

    def _piece(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        if self.second.is_control(i) or self.second.is_unknown(i):
            return b""
        return bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()

    def key(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return a.astype(np.uint64) << np.uint64(32) | b.astype(np.uint64)

    def _possible_pairs(self) -> np.ndarray:
        """All pairs of which one token's bytes end with the other's."""
        ids: tuple[dict[bytes, list[int]], ...] = ({}, {})
        for of_bytes, side in zip(ids, (self.a, self.b), strict=True):
            for i, token in enumerate(side.tokens):
                if token:
                    of_bytes.setdefault(token, []).append(i)
        found = []
        for token, own in ids[0].items():
            found += [(i, j) for at in range(len(token)) for j in ids[1].get(token[at:], ()) for i in own]
        for token, own in ids[1].items():
            found += [(i, j) for at in range(1, len(token)) for i in ids[0].get(token[at:], ()) for j in own]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return self.key(pairs[:, 0], pairs[:, 1])

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Token ids of both sides for each text; none if it is empty or its bytes get lost."""
        out = []
        for text, second in zip(texts, self.second.encode(texts, num_threads=1), strict=True):
            spaced = " " + text
            first, data = self.first.encode_ordinary(spaced), spaced.encode()
            whole = all(b"".join([side.tokens[i] for i in ids]) == data for side, ids in ((self.a, first), (self.b, second)))
            pair = (first, second) if text and whole else ([], [])
            out.append((np.array(pair[0], self.a.kind), np.array(pair[1], self.b.kind)))
        return out

    def links(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of linked tokens: those that end at the same byte."""
        ends_a, ends_b = np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b])
        at_b = np.searchsorted(ends_b, ends_a)
        at_a = np.flatnonzero(ends_b[at_b] == ends_a) if len(a) else at_b
        return at_a, at_b[at_a]

    def numbers(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The numbers of linked pairs."""
        found = self.pairs.number(self.key(a, b))
        if len(found) and found.min() < 0:
            raise ValueError("tokens are linked that share no ending")
        return found

    def write_groups(self, a, b, at_a, at_b, from_a, from_b) -> pa.Array:
        """``a1,a2|b1;a3|b2,b3`` for each text: the ids of every group, first side before second.

        ``at_a`` and ``at_b`` are the places of linked tokens, ``from_a`` and ``from_b`` where texts start.
        """
        group_a, group_b = np.searchsorted(at_a, np.arange(len(a))), np.searchsorted(at_b, np.arange(len(b)))
        place_a = np.arange(len(a)) + np.concatenate([[0], at_b + 1])[group_a]
        place_b = np.arange(len(b)) + (at_a + 1)[group_b]
        rows = np.empty(len(a) + len(b), np.int64)
        n_a, n_b = len(self.a.tokens), len(self.b.tokens)
        rows[place_a], rows[place_b] = a, 3 * n_a + b
        rows[place_a[at_a]] += n_a
        rows[place_b[at_b]] += 2 * n_b
        written = self.written.take(pa.array(rows))
        _, offsets, data = written.buffers()
        ends = np.frombuffer(offsets, np.int64)[from_a + from_b]
        data = memoryview(data or b"")
        return pa.array([str(data[i : max(i, j - 1)], "ascii") for i, j in zip(ends[:-1], ends[1:], strict=True)], pa.string())


@lru_cache(maxsize=1)
def _loaded(ranks: bytes, model: bytes) -> Alignment:
    return Alignment(ranks, model)


def _add_up(vectors: DataFrame, size: int) -> np.ndarray:
    """The sum of all rows' vectors: each task adds up those it reads, ``FAN_IN`` tasks' sums meet in the next."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for row in batch.column("counts"):
                total += np.frombuffer(row.as_buffer(), np.int64)
        yield pa.record_batch({"counts": pa.array([total.tobytes()], pa.binary())})

    tasks = vectors.rdd.getNumPartitions()
    while tasks > 1:
        tasks = -(-tasks // FAN_IN)
        vectors = vectors.repartition(tasks).mapInArrow(add, "counts binary")
    total = np.zeros(size, np.int64)
    for row in vectors.collect():
        total += np.frombuffer(row.counts, np.int64)
    return total


def align_tokens(documents: DataFrame, ranks_file: str, model_file: str) -> DataFrame:
    """Align both tokenizers' tokens in every row of ``documents (doc_id, text, ...)``.

    The first tokenizer reads a space and the text, the second adds the space itself;
    strings of special tokens are plain text. Per row: ``doc_id``, ``n_a`` and ``n_b``
    tokens, ``n_groups``, ``n_links``, ``n_best`` links whose pair is linked most often in
    all documents among the pairs of its second token (ties count), ``count_sum``, the
    links' counts added up, and ``groups`` written as ``a1,a2|b1;a3|b2,b3``. Null and empty
    texts, and texts whose bytes a tokenizer changes, have zeros and no groups.
    """
    spark = documents.sparkSession
    with open(ranks_file, "rb") as ranks, open(model_file, "rb") as model:
        files = spark.sparkContext.broadcast((ranks.read(), model.read()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alignment = _loaded(*files.value)
        for batch in batches:
            for part in raw_slices(batch, "text"):
                encoded = alignment.encode(part.column("text").to_pylist())
                sides = {name: pa.array([ids[i].tobytes() for ids in encoded], pa.binary()) for i, name in enumerate("ab")}
                yield pa.record_batch({"doc_id": part.column("doc_id"), **sides})

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    encoded = Scratch(spark, "token-alignment").store(rows.mapInArrow(encode, "doc_id long, a binary, b binary"))
    return _look_up(encoded, count_links(encoded, files), files)


def _aligned(alignment: Alignment, part: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """All rows as one text: both sides' ids, the places of linked ones, and where each row's links and ids start."""
    (data_a, bounds_a), (data_b, bounds_b) = (raw_bytes(part.column(side)) for side in "ab")
    from_a, from_b = bounds_a // alignment.a.kind.itemsize, bounds_b // alignment.b.kind.itemsize
    a, b = data_a.view(alignment.a.kind).astype(np.int64), data_b.view(alignment.b.kind).astype(np.int64)
    at_a, at_b = alignment.links(a, b)
    return a, b, at_a, at_b, np.searchsorted(at_a, from_a), from_a, from_b


def count_links(encoded: DataFrame, files: Broadcast) -> np.ndarray:
    """How often each numbered pair is linked in all documents."""
    size = len(_loaded(*files.value).pairs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alignment, total = _loaded(*files.value), np.zeros(size, np.int64)
        for batch in batches:
            for part in raw_slices(batch, "a"):
                a, b, at_a, at_b, *_ = _aligned(alignment, part)
                total += np.bincount(alignment.numbers(a[at_a], b[at_b]), minlength=size)
        yield pa.record_batch({"counts": pa.array([total.tobytes()], pa.binary())})

    return _add_up(encoded.select("a", "b").mapInArrow(count, "counts binary"), size)


def _look_up(encoded: DataFrame, counts: np.ndarray, files: Broadcast) -> DataFrame:
    second = (_loaded(*files.value).pairs.keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
    highest = np.zeros(second.max(initial=-1) + 1, np.int64)
    np.maximum.at(highest, second, counts)
    tables = encoded.sparkSession.sparkContext.broadcast((counts, (counts == highest[second]).astype(np.int64)))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alignment = _loaded(*files.value)
        for batch in batches:
            for part in raw_slices(batch, "a"):
                a, b, at_a, at_b, links, from_a, from_b = _aligned(alignment, part)
                numbers = alignment.numbers(a[at_a], b[at_b])
                total, best = (np.diff(np.concatenate([[0], np.cumsum(x[numbers])])[links]) for x in tables.value)
                n = pa.array(np.diff(links))
                columns = [part.column("doc_id"), pa.array(np.diff(from_a)), pa.array(np.diff(from_b)), n, n, pa.array(best), pa.array(total)]
                groups = alignment.write_groups(a, b, at_a, at_b, from_a, from_b)
                yield pa.record_batch([*columns, groups], names=[*LONGS, "groups"])

    return encoded.mapInArrow(look_up, ", ".join(f"{c} long" for c in LONGS) + ", groups string")


def default_files(tokenizers: str | None = None) -> tuple[str, str]:
    """The two vocabulary files in a folder (default: ``TOKENIZER_DIR``)."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model")
