"""Toxicity: a linear text classifier that must not react to who is mentioned.

Labelled texts that name a group of people are copied with the name swapped for another
group's. Training adds a penalty on the squared difference between both scores, so a
neutral mention of any group stays neutral. Features are hashed words and word stems
(openings of longer words), which carry over to unseen compounds and endings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tierflow.llm.hashed import LinearModel, Rows, hashed_rows, labelled_sample, leader, row_numbers, seeded, with_score
from tierflow.llm.words import BASE, NOT_LETTER, slices, word_codes, words_of

BITS = 20
STEM_BYTES = range(4, 11)

# Names of groups of people; within one line, each can stand in for the others.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("gay", "lesbian", "bisexual", "transgender", "straight"),
    ("immigrants", "refugees", "foreigners", "locals", "natives"),
    ("disabled", "deaf", "blind", "elderly", "young"),
    ("frauen", "männer", "muslime", "christen", "juden", "ausländer", "flüchtlinge"),
    ("femmes", "hommes", "musulmans", "chrétiens", "juifs", "étrangers", "réfugiés"),
    ("mujeres", "hombres", "musulmanes", "cristianos", "judíos", "extranjeros", "refugiados"),
)


def toxicity_features(texts: pa.Array, bits: int = BITS) -> Rows:
    """Hashed words and stems of each text; an empty or null text has none."""
    words = words_of(texts, NOT_LETTER)
    at = row_numbers(words.offsets)
    parts = [(at, seeded(words.hashes, 11))]
    opening, scale = np.zeros(len(at), np.uint64), 1
    for k in range(STEM_BYTES.stop - 1):
        longer = np.flatnonzero(words.lengths > k + 1)
        at, opening = at[longer], opening[longer]
        words = words._replace(starts=words.starts[longer], lengths=words.lengths[longer])
        opening = opening + word_codes(words.data[words.starts + k]) * np.uint64(scale)
        scale = scale * BASE % (1 << 64)
        if k + 1 in STEM_BYTES:
            parts.append((at, seeded(opening, 13 + k)))
    return hashed_rows(parts, len(texts), bits, presence=True)


class IdentitySwaps:
    """Replaces every identity term of a text by another of its line."""

    def __init__(self, terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> None:
        self.line = {word: line for line in terms for word in line}
        self.pattern = re.compile(r"\b(" + "|".join(sorted(map(re.escape, self.line), key=len, reverse=True)) + r")\b", re.IGNORECASE)

    def swap(self, text: str | None, step: int) -> str | None:
        """The text with each term moved ``step`` places along its line; None if it names no group."""

        def other(match: re.Match[str]) -> str:
            word = match[0].lower()
            line = self.line[word]
            return line[(line.index(word) + 1 + step % (len(line) - 1)) % len(line)]

        swapped, n = self.pattern.subn(other, text or "")
        return swapped if n else None


def fit_with_counterfactuals(
    rows: Rows,
    labels: np.ndarray,
    swapped: Rows,
    origins: np.ndarray,
    bits: int = BITS,
    *,
    penalty: float = 0.1,
    passes: int = 6,
    alpha: float = 0.5,
    beta: float = 1.0,
    l1: float = 4.0,
    l2: float = 0.0,
) -> LinearModel:
    """Logistic regression with a penalty on score changes under identity swaps.

    Row ``origins[j]`` of ``rows`` is the text whose swapped copy is row ``j`` of
    ``swapped``. The penalty is ``penalty / 2`` times the squared change of the score's
    log-odds. ``l1`` keeps the weights of all but the telling words at zero.
    """
    size = 1 << bits
    pull, seen = np.zeros(size + 1), np.zeros(size + 1)
    twins: dict[int, list[int]] = {}
    for j, i in enumerate(origins):
        twins.setdefault(int(i), []).append(j)

    def weights_of(columns: np.ndarray) -> np.ndarray:
        return leader(pull[columns], seen[columns], alpha, beta, l1, l2)

    def step(columns: np.ndarray, weights: np.ndarray, gradient: np.ndarray) -> None:
        grown = seen[columns] + gradient * gradient
        pull[columns] += gradient - (np.sqrt(grown) - np.sqrt(seen[columns])) / alpha * weights
        seen[columns] = grown

    order = np.random.Generator(np.random.PCG64(2))
    for _ in range(passes):
        for i in order.permutation(len(labels)):
            columns = rows.columns[rows.offsets[i] : rows.offsets[i + 1]]
            known = np.append(columns, size)
            weights = weights_of(known)
            error = 1 / (1 + np.exp(-np.clip(weights.sum(), -30, 30))) - labels[i]
            step(known, weights, np.full(len(known), error))
            for j in twins.get(int(i), ()):
                other = swapped.columns[swapped.offsets[j] : swapped.offsets[j + 1]]
                gone, come = np.setdiff1d(columns, other), np.setdiff1d(other, columns)
                moved = np.concatenate([gone, come])
                sign = np.repeat([1.0, -1.0], [len(gone), len(come)])
                weights = weights_of(moved)
                step(moved, weights, penalty * (weights @ sign) * sign)
    weights = weights_of(np.arange(size + 1))
    return LinearModel(weights[:size].astype(np.float32), float(weights[size]))


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_rows: int = 16_000,
    terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
) -> LinearModel:
    """Fit the classifier on at most ``max_rows`` labelled texts, drawn evenly, and their swapped copies.

    Texts are swapped and turned into features on the executors; only features and
    labels reach the driver. Without any usable label, every text will score 0.5.
    """

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        swaps = IdentitySwaps(terms)
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part.column("text").to_pylist()
                copies = [[x for step in (0, 1) if (x := swaps.swap(text, step)) is not None] for text in texts]
                rows = toxicity_features(pa.array(texts + sum(copies, []), pa.string()))
                cut = [rows.columns[a:b].tobytes() for a, b in zip(rows.offsets, rows.offsets[1:], strict=False)]
                swapped = iter(cut[len(texts) :])
                yield pa.RecordBatch.from_pydict({
                    "label": part.column("label"),
                    "columns": cut[: len(texts)],
                    "swapped": [[next(swapped) for _ in own] for own in copies],
                }, pa.schema({"label": pa.float64(), "columns": pa.binary(), "swapped": pa.list_(pa.binary())}))

    sample = labelled_sample(documents, labels, label, max_rows)
    table = sample.mapInArrow(featurise, "label double, columns binary, swapped array<binary>").toArrow()
    if not len(table):
        return LinearModel(np.zeros(1 << BITS, np.float32), 0.0)
    swapped = table["swapped"].to_pylist()
    origins = np.repeat(np.arange(len(swapped)), [len(x) for x in swapped])
    return fit_with_counterfactuals(
        _rows(table["columns"].to_pylist()), np.array(table["label"]), _rows(sum(swapped, [])), origins
    )


def _rows(columns: list[bytes]) -> Rows:
    joined = np.frombuffer(b"".join(columns), np.int32)
    offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in columns])]).astype(np.int64)
    return Rows(joined, np.ones(len(joined), np.float32), offsets)


def score_toxicity(documents: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher is more likely toxic) to every document."""
    return with_score(documents, model, toxicity_features)
