"""Sets of word runs (shingles) of whole texts, as 64-bit hashes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tierflow.llm.hashed import row_numbers
from tierflow.llm.words import BASE, mix, ngrams, words_of


class ShingleSets(NamedTuple):
    """Text ``i`` has the distinct, rising hashes ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray


def shingle_sets(texts: pa.Array, n: int) -> ShingleSets:
    """The distinct runs of ``n`` words of each text.

    A text with fewer words has its whole sequence as its one shingle; a text without
    words, or null, has none.
    """
    words = words_of(texts)
    runs, offsets = ngrams(words, n)
    counts = np.diff(words.offsets)
    short = np.flatnonzero((counts > 0) & (counts < n))
    whole = np.zeros(len(short), np.uint64)
    for k in range(n - 1):
        there = counts[short] > k
        whole[there] = (whole[there] + np.uint64(k + 1)) * np.uint64(BASE) + words.hashes[words.offsets[short[there]] + k]
    row = np.concatenate([row_numbers(offsets), short])
    hashes = np.concatenate([runs, mix(whole)])
    order = np.argsort(hashes)
    order = order[np.argsort(row[order], kind="stable")]
    row, hashes = row[order], hashes[order]
    new = np.concatenate([[True], (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])])[: len(row)]
    return ShingleSets(hashes[new], np.searchsorted(row[new], np.arange(len(texts) + 1)))
