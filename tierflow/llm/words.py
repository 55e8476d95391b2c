"""Words of whole text batches as 64-bit hashes, computed with array arithmetic.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; ``A-Z`` counts as ``a-z``. Equal words always get equal hashes
and different words practically never do, in every process, so hashes can be shuffled
and joined in place of the words. No Python object is made for a word, which keeps the
cost at a few nanoseconds a character.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18
SLICE_BYTES = 1 << 20
SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
NOT_LETTER = np.array([i < 128 and not chr(i).isalpha() for i in range(256)])

_CODES = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, 256, np.uint64)
_CODES[65:91] = _CODES[97:123]
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def word_codes(data: np.ndarray) -> np.ndarray:
    """The 64-bit code of each byte; a word's hash sums them, weighted by powers of ``BASE``."""
    return _CODES[data]


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    hashes = hashes ^ (hashes >> np.uint64(32))
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse, grown as needed."""

    up = _powers(BASE, BLOCK_BYTES)
    down = _powers(INVERSE, BLOCK_BYTES)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n <= len(cls.up):
            return cls.up, cls.down
        return _powers(BASE, n), _powers(INVERSE, n)


class Words(NamedTuple):
    """Words of a run of texts: text ``i`` owns ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    data: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and each text's bounds; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def _cuts(data: np.ndarray, bounds: np.ndarray, separator: np.ndarray) -> Iterator[tuple[int, int]]:
    """Blocks of about ``BLOCK_BYTES`` that cut no word."""
    at, end = 0, len(data)
    while at < end:
        to = at + BLOCK_BYTES
        if to < end:
            whole = bounds[np.searchsorted(bounds, to, "right") - 1]
            if whole > at:
                to = int(whole)
            else:
                gaps = np.flatnonzero(separator[data[at:to]])
                if len(gaps):
                    to = at + int(gaps[-1]) + 1
                else:
                    stop = int(bounds[np.searchsorted(bounds, at, "right")])
                    gaps = np.flatnonzero(separator[data[to:stop]])
                    to = to + int(gaps[0]) + 1 if len(gaps) else stop
        yield at, min(to, end)
        at = min(to, end)


def words_of(texts: pa.Array, separator: np.ndarray = SEPARATOR) -> Words:
    """Hash every word of every text; empty and null texts have none.

    ``separator`` tells for each byte whether it parts words; ``NOT_LETTER`` gives runs
    of letters instead.
    """
    codes = np.where(separator, np.uint64(0), _CODES)
    data, bounds = text_bytes(texts)
    hashes, starts, lengths = [], [], []
    for at, to in _cuts(data, bounds, separator):
        part = data[at:to]
        inside = ~separator[part]
        edges = bounds[np.searchsorted(bounds, at) : np.searchsorted(bounds, to)] - at
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        opens[edges] = inside[edges]
        closes[edges[edges > 0] - 1] = inside[edges[edges > 0] - 1]
        first = np.flatnonzero(opens)
        if not len(first):
            continue
        up, down = _Powers.upto(len(part))
        values = codes[part]
        values *= up[: len(part)]
        hashes.append(mix(np.add.reduceat(values, first) * down[first]))
        starts.append(first + at)
        lengths.append(np.flatnonzero(closes) + 1 - first)
    joined = [np.concatenate(x) if x else np.zeros(0, kind) for x, kind in ((hashes, np.uint64), (starts, np.int64), (lengths, np.int64))]
    return Words(joined[0], np.searchsorted(joined[1], bounds), joined[1], joined[2], data)


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``limit`` bytes of text (one row at least)."""
    _, bounds = text_bytes(batch.column(text))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` words within one text, and each text's bounds in them."""
    counts = np.diff(words.offsets)
    kept = np.maximum(counts - (n - 1), 0)
    offsets = np.concatenate([[0], np.cumsum(kept)])
    total = len(words.hashes) - (n - 1)
    if total <= 0 or not offsets[-1]:
        return np.zeros(0, np.uint64), np.zeros(len(counts) + 1, np.int64)
    runs = words.hashes[:total].copy()
    for k in range(1, n):
        runs *= np.uint64(BASE)
        runs += words.hashes[k : k + total]
    at = np.repeat(words.offsets[:-1] - offsets[:-1], kept) + np.arange(offsets[-1])
    return mix(runs[at]), offsets
