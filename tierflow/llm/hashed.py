"""Sparse hashed feature rows for linear text classifiers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.llm.words import Words, mix, slices


class Rows(NamedTuple):
    """Row ``i`` has the distinct features ``columns[offsets[i]:offsets[i + 1]]``."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class LinearModel:
    """Weights by hashed column, and the intercept."""

    weights: np.ndarray
    bias: float


def row_numbers(offsets: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int64), np.diff(offsets))


def seeded(hashes: np.ndarray, seed: int) -> np.ndarray:
    """Keep the hashes of one kind of feature apart from those of the others."""
    return mix(hashes ^ np.uint64((seed * 0x9E3779B97F4A7C15) & (2**64 - 1)))


def hashed_rows(parts: list[tuple[np.ndarray, np.ndarray]], n_rows: int, bits: int, *, presence: bool = False) -> Rows:
    """Gather (row number, feature hash) pairs into rows of distinct columns.

    A value is ``log(1 + count)``, scaled so that each row has length one: long texts
    weigh no more than short ones. With ``presence`` every value is one instead, so a
    single telling word counts alike in a short and a long text. A row without features
    is empty.
    """
    rows = np.concatenate([p[0] for p in parts]).astype(np.uint64)
    keys = np.concatenate([p[1] for p in parts]) >> np.uint64(64 - bits)
    keys |= rows << np.uint64(bits)
    keys.sort()
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.append(first, len(keys)))
    keys = keys[first]
    at = (keys >> np.uint64(bits)).astype(np.int64)
    offsets = np.searchsorted(at, np.arange(n_rows + 1))
    values = np.ones(len(keys)) if presence else np.log1p(counts)
    if not presence:
        values /= np.sqrt(np.bincount(at, values * values, n_rows))[at]
    return Rows((keys & np.uint64((1 << bits) - 1)).astype(np.int32), values.astype(np.float32), offsets)


def scores(rows: Rows, weights: np.ndarray, bias: float) -> np.ndarray:
    """Logistic scores of all rows as sparse dot products; an empty row scores the bias alone."""
    n_rows = len(rows.offsets) - 1
    sums = np.bincount(row_numbers(rows.offsets), weights[rows.columns] * rows.values, n_rows)
    return 1 / (1 + np.exp(-np.clip(sums + bias, -30, 30)))


def word_shapes(words: Words) -> np.ndarray:
    """A small number for each word's outer form: case, closing character, length, repetition.

    Words that differ only in their letters share a shape, so runs of shapes tell prose
    from shouting, tables, symbol noise and repeated words in any language.
    """
    data, starts, ends = words.data, words.starts, words.starts + words.lengths - 1
    if not len(starts):
        return np.zeros(0, np.uint64)
    upper = (data >= 65) & (data <= 90)
    letter = upper | ((data >= 97) & (data <= 122)) | (data >= 128) | ((data >= 48) & (data <= 57))
    low = np.concatenate([[0], np.cumsum((data >= 97) & (data <= 122), dtype=np.int32)])
    caps = upper[starts].astype(np.uint64) * np.uint64(2) + (low[ends + 1] == low[starts])
    close = np.where(letter[ends], 0, data[ends]).astype(np.uint64)
    size = np.minimum(words.lengths // 4, 6).astype(np.uint64)
    same = np.zeros(len(starts), np.uint64)
    same[1:] = words.hashes[1:] == words.hashes[:-1]
    same[words.offsets[:-1][words.offsets[:-1] < len(same)]] = 0
    return ((close * np.uint64(4) + caps) * np.uint64(8) + size) * np.uint64(2) + same + np.uint64(1)


def leader(pull: np.ndarray, seen: np.ndarray, alpha: float, beta: float, l1: float, l2: float) -> np.ndarray:
    """The weights that minimise all past losses plus the penalties, column by column."""
    return np.where(np.abs(pull) <= l1, 0.0, (np.sign(pull) * l1 - pull) / ((beta + np.sqrt(seen)) / alpha + l2))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` labelled texts as ``(text, label)``, drawn evenly by the hash of ``doc_id``.

    Rows of ``labels`` without a label or a document are left out; a document labelled
    twice counts twice.
    """
    drawn = (
        labels.select("doc_id", F.col(label).cast("double").alias("label"))
        .where("doc_id is not null and label is not null")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(max_rows)
    )
    return documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "label")


def with_score(documents: DataFrame, model: LinearModel, features: Callable[[pa.Array], Rows]) -> DataFrame:
    """Add ``score``, the model's probability of label 1, for every whole text.

    Null and empty texts score by the intercept. A column named ``score`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast((model.weights, model.bias))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        parts = [scores(features(part.column("text")), *shared.value) for part in slices(batch, "text")]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

    return documents.withColumn("score", score("text"))
