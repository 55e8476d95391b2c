"""Text quality: a hashed word n-gram logistic regression.

Features are single words and pairs of neighbouring words, plus runs of one to three word
shapes (see :func:`tierflow.llm.hashed.word_shapes`), hashed into a fixed number of columns.
Training follows the regularised leader (FTRL-proximal): each column keeps its own step
size, and columns without evidence stay at exactly zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tierflow.llm.hashed import (
    LinearModel,
    Rows,
    hashed_rows,
    labelled_sample,
    leader,
    row_numbers,
    seeded,
    with_score,
    word_shapes,
)
from tierflow.llm.words import Words, ngrams, slices, words_of

BITS = 18


def quality_features(texts: pa.Array, bits: int = BITS) -> Rows:
    """Hashed features of each text; an empty or null text has none."""
    words = words_of(texts)
    shapes = seeded(word_shapes(words), 7)
    shaped = Words(shapes, words.offsets, words.starts, words.lengths, words.data)
    parts = [(row_numbers(words.offsets), seeded(words.hashes, 1)), (row_numbers(words.offsets), shapes)]
    for seed, source, n in ((2, words, 2), (3, shaped, 2), (4, shaped, 3)):
        runs, offsets = ngrams(source, n)
        parts.append((row_numbers(offsets), seeded(runs, seed)))
    return hashed_rows(parts, len(texts), bits)


def follow_the_leader(
    rows: Rows,
    labels: np.ndarray,
    bits: int = BITS,
    *,
    passes: int = 4,
    alpha: float = 2.0,
    beta: float = 1.0,
    l1: float = 0.05,
    l2: float = 0.02,
) -> LinearModel:
    """Fit a logistic regression by FTRL-proximal updates, one row at a time."""
    size = 1 << bits
    pull, seen = np.zeros(size + 1), np.zeros(size + 1)
    order = np.random.Generator(np.random.PCG64(1))
    for _ in range(passes):
        for i in order.permutation(len(labels)):
            at = slice(rows.offsets[i], rows.offsets[i + 1])
            columns = np.append(rows.columns[at], size)
            values = np.append(rows.values[at], 1.0)
            weights = leader(pull[columns], seen[columns], alpha, beta, l1, l2)
            error = 1 / (1 + np.exp(-np.clip(weights @ values, -30, 30))) - labels[i]
            step = error * values
            grown = seen[columns] + step * step
            pull[columns] += step - (np.sqrt(grown) - np.sqrt(seen[columns])) / alpha * weights
            seen[columns] = grown
    weights = leader(pull, seen, alpha, beta, l1, l2)
    return LinearModel(weights[:size].astype(np.float32), float(weights[size]))


def train_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = 8_000) -> LinearModel:
    """Fit the classifier on at most ``max_rows`` labelled texts, drawn evenly.

    Features are computed on the executors; only they and the labels reach the driver.
    Without any usable label, every text will score 0.5.
    """

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = quality_features(part.column("text"))
                cut = list(zip(rows.offsets, rows.offsets[1:], strict=False))
                yield pa.RecordBatch.from_pydict({
                    "label": part.column("label"),
                    "columns": [rows.columns[a:b].tobytes() for a, b in cut],
                    "amounts": [rows.values[a:b].tobytes() for a, b in cut],
                })

    sample = labelled_sample(documents, labels, label, max_rows)
    table = sample.mapInArrow(featurise, "label double, columns binary, amounts binary").toArrow()
    columns = [np.frombuffer(x, np.int32) for x in table["columns"].to_pylist()]
    amounts = [np.frombuffer(x, np.float32) for x in table["amounts"].to_pylist()]
    if not columns:
        return LinearModel(np.zeros(1 << BITS, np.float32), 0.0)
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in columns])])
    return follow_the_leader(Rows(np.concatenate(columns), np.concatenate(amounts), offsets), np.array(table["label"]))


def score_quality(documents: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) to every document."""
    return with_score(documents, model, quality_features)
