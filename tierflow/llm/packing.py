"""Packing documents into training sequences, in order, with little padding.

The token stream of consecutive documents is cut into windows of at most one sequence
length. Dynamic programming picks the cuts: a window costs its padding, and a cut costs
nothing at the end of a document, little after a sentence and more elsewhere. The best
start of a window is the least of ``cost + position`` over a sliding range, which a
monotone queue gives in constant time.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tierflow.llm.words import slices

LENGTH = 2048
STRETCH = 96 * LENGTH
SENTENCE_CUT, INNER_CUT, WINDOW = 2, 12, 8
REMEMBERED = 500_000
LEARN_AT_ONCE = 4096
# Letters and other signs whose kind and lower case are the same in every version of Unicode, and which never combine:
# Latin, Cyrillic, Japanese, Chinese and Korean letters; common punctuation.
LETTERS = "a-zA-Z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u017f\u0400-\u0481\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5\uac00-\ud7a3"
SIGNS = "!-/:-@\\[-`{-~\u00a1-\u00a9\u00ab\u00ac\u00ae-\u00b1\u00b4\u00b6-\u00b8\u00bb\u00bf\u00d7\u00f7\u2010-\u2027\u3001-\u3003\u3008-\u3011\uff01-\uff0f\uff1a-\uff20"
UNFAMILIAR = re.compile(f"[^ \t\n\r0-9{LETTERS}{SIGNS}]")
PIECE = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[0-9]|[{SIGNS}]+ ?|\n")
AT_SPACES = re.compile(r"\n|[^ \n]+ ?")
SENTENCE_ENDS = (". ", "! ", "? ", "\u3002", "\u3002 ", "\n")
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class PieceEncoder:
    """Token ids and sentence ends of texts, for tokenizers that lower-case, part words from punctuation and drop white space.

    Text is lower-cased and cut into words, digits and punctuation, as such a tokenizer does
    itself; each new piece is encoded once and its ids are looked up from then on. A text with
    characters outside ``LETTERS`` and ``SIGNS``, or with what may be a special token, is cut at spaces only.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.number: dict[str, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.starts, self.sizes, self.ends = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)

    def _learn(self, parts: list[str]) -> None:
        ids, sizes = [], []
        for at in range(0, len(parts), LEARN_AT_ONCE):
            for x in self.tokenizer.encode_batch_fast(parts[at : at + LEARN_AT_ONCE], add_special_tokens=False):
                own = x.ids
                ids += own
                sizes.append(len(own))
        self.number.update(zip(parts, range(len(self.number), len(self.number) + len(parts)), strict=True))
        sizes = np.array(sizes, np.int64)
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.ids = np.concatenate([self.ids, np.array(ids, np.int32)])
        self.ends = np.concatenate([self.ends, np.array([x.endswith(SENTENCE_ENDS) for x in parts], bool)])

    def encode(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of each text, and the numbers of ids before each sentence end."""
        cut = [AT_SPACES.findall(x) if "<|" in x or UNFAMILIAR.search(x) else PIECE.findall(x.lower()) for x in (text or "" for text in texts)]
        if len(self.number) > REMEMBERED:
            self.__init__(self.tokenizer)
        if new := set().union(*cut).difference(self.number):
            self._learn(list(new))
        out = []
        for parts in cut:
            at = np.fromiter(map(self.number.__getitem__, parts), np.int64, len(parts))
            sizes = self.sizes[at]
            reached = np.cumsum(sizes)
            ids = self.ids[np.repeat(self.starts[at] - reached + sizes, sizes) + np.arange(sizes.sum())]
            out.append((ids, np.unique(reached[self.ends[at]])))
        return out


def choose_cuts(positions: np.ndarray, penalties: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """The cheapest rising subset of ``positions`` from the first to the last, no gap above ``length``.

    A window costs ``length`` minus its size, or nothing if its size is a power of two;
    each cut adds its penalty. Neighbouring positions must lie at most ``length`` apart.
    """
    n = len(positions)
    exact: list[list[int]] = [[] for _ in range(n)]
    for k in range(length.bit_length()):
        at = np.searchsorted(positions, positions - (1 << k))
        for i in np.flatnonzero((positions[at] == positions - (1 << k))).tolist():
            exact[i].append(int(at[i]))
    where, penalty = positions.tolist(), penalties.tolist()
    cost, origin = [0.0] * n, [0] * n
    queue = deque([0])
    for i in range(1, n):
        here = where[i]
        while where[queue[0]] < here - length:
            queue.popleft()
        best = queue[0]
        least = cost[best] + length - here + where[best]
        for j in exact[i]:
            if cost[j] < least:
                best, least = j, cost[j]
        cost[i], origin[i] = least + penalty[i] + WINDOW, best
        level = cost[i] + here
        while queue and cost[queue[-1]] + where[queue[-1]] >= level:
            queue.pop()
        queue.append(i)
    path = [n - 1]
    while path[-1]:
        path.append(origin[path[-1]])
    return positions[path[::-1]]


class _Stream:
    """Tokens that wait for their cuts."""

    def __init__(self, length: int) -> None:
        self.length = length
        self.documents: list[tuple[int | None, int, np.ndarray, np.ndarray, int]] = []
        self.size = 0
        self.sequences = 0

    def add(self, doc_id: int | None, ids: np.ndarray, sentences: np.ndarray) -> None:
        self.documents.append((doc_id, 0, ids, sentences, len(ids)))
        self.size += len(ids)

    def cut(self, last: bool) -> Iterator[tuple]:
        """Pieces of all windows; unless ``last``, the final window stays for later."""
        if not self.documents:
            return
        ends = np.cumsum([len(d[2]) for d in self.documents])
        starts = np.concatenate([[0], ends[:-1]])
        penalties = np.full(self.size + 1, np.inf)
        penalties[np.concatenate([s + d[3] - d[1] for s, d in zip(starts, self.documents, strict=True)]).astype(np.int64)] = SENTENCE_CUT
        penalties[0] = penalties[ends] = 0
        open_ended = np.flatnonzero(np.diff(known := np.flatnonzero(penalties < np.inf)) > 64)
        for i in open_ended:
            inner = slice(known[i] + 32, known[i + 1], 32)
            penalties[inner] = INNER_CUT
        if last:
            tail = penalties[-self.length - 1 :]
            tail[tail == np.inf] = INNER_CUT
        positions = np.flatnonzero(penalties < np.inf)
        cuts = choose_cuts(positions, penalties[positions], self.length)
        if not last:
            cuts = cuts[:-1]
        edges = np.unique(np.concatenate([cuts, starts[starts < cuts[-1]]]))
        documents = np.searchsorted(ends, edges[:-1], "right").tolist()
        windows = np.searchsorted(cuts, edges[:-1], "right") - 1
        for a, b, d, w, c in zip(edges[:-1].tolist(), edges[1:].tolist(), documents, windows.tolist(), cuts[windows].tolist(), strict=True):
            doc_id, before, ids, _, total = self.documents[d]
            own = int(starts[d])
            yield doc_id, before + a - own, b - a, ids[a - own : b - own].astype("<u4").tobytes(), total, self.sequences + w, a - c
        self.sequences += len(cuts) - 1
        done = int(cuts[-1])
        left = []
        for own, (doc_id, before, ids, sentences, total) in zip(starts.tolist(), self.documents, strict=True):
            if own + len(ids) > done:
                skip = max(0, done - own)
                left.append((doc_id, before + skip, ids[skip:], sentences[sentences > before + skip], total))
        self.documents, self.size = left, self.size - done


def pack(documents: DataFrame, tokenizer_path: str, end_id: int = 1, length: int = LENGTH) -> DataFrame:
    """Cut all documents into pieces and lay them gapless into sequences of at most ``length`` tokens.

    ``length`` must be a power of two. Each document is its tokens followed by
    ``end_id``, so null and empty texts are one token. Every token lies in exactly one
    piece. Returns for each piece ``doc_id``, ``start`` (tokens of its document before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence. Documents keep the order in which
    each task reads them; memory is bounded by a stretch of tokens or the longest document.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(shared.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encoder, stream, end = PieceEncoder(tokenizer), _Stream(length), np.array([end_id], np.int32)
        first = TaskContext.get().partitionId() << 32

        def flush(last: bool) -> Iterator[pa.RecordBatch]:
            if rows := list(stream.cut(last)):
                columns = list(zip(*rows, strict=True))
                columns[5] = [first + x for x in columns[5]]
                kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
                names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                encoded = encoder.encode(part.column("text").to_pylist())
                for doc_id, (ids, sentences) in zip(part.column("doc_id").to_pylist(), encoded, strict=True):
                    stream.add(doc_id, np.concatenate([ids, end]), sentences)
                    if stream.size > STRETCH:
                        yield from flush(False)
        yield from flush(True)
        del encoder, stream, tokenizer
        pa.default_memory_pool().release_unused()

    return documents.select("doc_id", "text").mapInArrow(pieces, PIECES)
