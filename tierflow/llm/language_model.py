"""Language-model scores of whole texts: a hashed maximum-entropy model with a class-factored softmax.

A word's probability is that of its class after the words before it, times that of its
shelf within the class after the same words, times its frequency on the shelf. Classes
group words by their last letters, which carry grammar and language; shelves part a class
by a hash of the word, so that a frequent word mostly has its shelf to itself. Class and
shelf are each predicted by a softmax over hashed features: the word before, the classes of
the two words before (an n-gram) and those one and two further back (skips). Each task
trains on the texts it holds and the tasks' weights are averaged. Where the corpus holds
the run of two or three words that a word ends, its counts refine the estimate.

Words are counted over the whole corpus. Texts are kept as blocks of word numbers with a
sorted dictionary each; dictionaries are cut by hash range, summed range by range, and the
totals go back to the blocks. Runs are counted in the same way, so what is learnt about
context grows with the corpus, as do the weights. No table of all words or runs is ever
held in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.llm.scratch import Scratch
from tierflow.llm.words import BASE, mix, slices, words_of

CLASSES = 64
SHELVES = 16
BLOCK_BYTES = 2 << 20
RANGE_WORDS = 400_000
RANGE_RUNS = 1_000_000
PRIOR = (1000.0, 30.0)
BATCH = 8192
END = np.uint64(0x5DEECE66D1234567)
END_CLASS = 0
LOWER = np.arange(256, dtype=np.uint64)
LOWER[65:91] += 32


def cells(words: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The class and shelf of each word as one number, ``class * SHELVES + shelf``."""
    return classes.astype(np.int64) * SHELVES + (mix(words ^ END) % np.uint64(SHELVES)).astype(np.int64)


def _encode(batch: pa.RecordBatch) -> dict[str, bytes | int]:
    """Words of one block: numbers into its sorted dictionary, ending each text with ``END``."""
    hashes, classes, sizes = [], [], []
    for part in slices(batch, "text"):
        words = words_of(part.column("text"))
        last = words.starts + words.lengths - 1
        ending = LOWER[words.data[last]] * np.uint64(256)
        ending += np.where(words.lengths > 1, LOWER[words.data[np.maximum(last - 1, 0)]], 0)
        kinds = (mix(ending + np.uint64(1)) % np.uint64(CLASSES - 1)).astype(np.uint8) + 1
        hashes.append(np.insert(words.hashes, words.offsets[1:], END))
        classes.append(np.insert(kinds, words.offsets[1:], END_CLASS))
        sizes.append(np.diff(words.offsets) + 1)
    hashes, classes, sizes = np.concatenate(hashes), np.concatenate(classes), np.concatenate(sizes)
    learnt = np.repeat(batch.column("learn").to_numpy(zero_copy_only=False), sizes)
    dictionary, first, words = np.unique(hashes, return_index=True, return_inverse=True)
    return {
        "sizes": sizes.tobytes(), "words": _bytes_of(words.astype(np.uint32)), "dictionary": _rising_bytes(dictionary),
        "classes": classes[first].tobytes(), "counts": _bytes_of(np.bincount(words[learnt], minlength=len(dictionary)).astype(np.uint32)),
        "tokens": len(words),
    }


def encode_corpus(documents: DataFrame) -> DataFrame:
    """Blocks of neighbouring documents ``(doc_id, text, learn)`` as binary arrays."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", BLOCK_BYTES):
                block = _encode(part)
                row = {k: [v] for k, v in block.items()}
                row |= {"doc_ids": [part.column("doc_id").to_pylist()], "learn": [part.column("learn").to_pylist()]}
                yield pa.RecordBatch.from_pydict(row, pa.schema(
                    {k: pa.int64() if k == "tokens" else pa.binary() for k in block} | {"doc_ids": pa.list_(pa.int64()), "learn": pa.list_(pa.bool_())}
                ))

    kind = "sizes binary, words binary, dictionary binary, classes binary, counts binary, tokens long, doc_ids array<long>, learn array<boolean>"
    return documents.mapInArrow(encode, kind).withColumn("block", F.monotonically_increasing_id())


def count_words(corpus: DataFrame, ranges: int) -> DataFrame:
    """For each block and hash range the corpus counts of the block's words, in the order of its dictionary.

    Each range also gives one row without a block: ``totals`` holds the learnt tokens of
    each shelf of each class, then its distinct words.
    """
    width = (1 << 64) // ranges + 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.array([min(i * width, 2**64 - 1) for i in range(ranges)], np.uint64)
        for batch in batches:
            for row in batch.to_pylist():
                words, classes, counts = _rising_numbers(row["dictionary"]), np.frombuffer(row["classes"], np.uint8), _numbers(row["counts"], np.uint32)
                at = np.append(np.searchsorted(words, edges), len(words))
                own = [(i, a, b) for i, (a, b) in enumerate(zip(at, at[1:], strict=False)) if b > a]
                yield pa.RecordBatch.from_pydict({
                    "range": pa.array([i for i, _, _ in own], pa.int32()), "block": pa.array([row["block"]] * len(own), pa.int64()),
                    "dictionary": [_rising_bytes(words[a:b]) for _, a, b in own],
                    "classes": [classes[a:b].tobytes() for _, a, b in own], "counts": [_bytes_of(counts[a:b]) for _, a, b in own],
                })

    def total(table: pa.Table) -> pa.Table:
        parts = [_rising_numbers(x) for x in table["dictionary"].to_pylist()]
        counts = np.concatenate([_numbers(x, np.uint32) for x in table["counts"].to_pylist()])
        classes = np.frombuffer(b"".join(table["classes"].to_pylist()), np.uint8)
        words, first, at = np.unique(np.concatenate(parts), return_index=True, return_inverse=True)
        sums = np.bincount(at, counts, len(words))
        own = cells(words, classes[first])
        known = np.bincount(own, sums > 0, CLASSES * SHELVES)
        totals = np.concatenate([np.bincount(own, sums, CLASSES * SHELVES), known]).astype(np.int64)
        cuts = np.cumsum([len(x) for x in parts])[:-1]
        return pa.table({
            "range": pa.array([table["range"][0].as_py()] * (len(parts) + 1), pa.int32()),
            "block": pa.array([*table["block"].to_pylist(), None], pa.int64()),
            "counts": pa.array([*(_bytes_of(x.astype(np.int64)) for x in np.split(sums[at], cuts)), None], pa.binary()),
            "totals": pa.array([*[None] * len(parts), totals.tolist()], pa.list_(pa.int64())),
        })

    pieces = corpus.select("block", "dictionary", "classes", "counts").mapInArrow(cut, "range int, block long, dictionary binary, classes binary, counts binary")
    return pieces.groupBy("range").applyInArrow(total, "range int, block long, counts binary, totals array<long>")


def _bytes_of(values: np.ndarray) -> bytes:
    """Numbers as all their first bytes, then all their second ones and so on, compressed."""
    return zstandard.compress(values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes(), 1)


def _numbers(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).reshape(-1)


def _rising_bytes(values: np.ndarray) -> bytes:
    """Sorted 64-bit numbers by their steps, which are smaller."""
    return _bytes_of(np.diff(values, prepend=np.uint64(0)))


def _rising_numbers(data: bytes) -> np.ndarray:
    return np.cumsum(_numbers(data, np.uint64), dtype=np.uint64)


def _look_back(sizes: np.ndarray) -> Callable[..., np.ndarray]:
    """A function that gives for each token the value ``k`` tokens before it in its text, else ``start``."""
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return lambda values, k, start=0: np.where(place >= k, np.concatenate([np.zeros(k, values.dtype), values[:-k]])[: len(values)], values.dtype.type(start))


def run_bits(tokens: int) -> int:
    """Bits of a run's hash: enough that about one run in 4,000 shares its hash, in a corpus of any size."""
    return min(63, (2 * tokens).bit_length() + 12)


def word_runs(words: np.ndarray, sizes: np.ndarray, bits: int) -> np.ndarray:
    """Hashes of the two words that end with each token, then of the three; zeros stand before a text."""
    back = _look_back(sizes)
    two = mix(words + mix(back(words, 1) + np.uint64(1)))
    return np.concatenate([two, mix(two + mix(back(words, 2) + np.uint64(2)))]) >> np.uint64(64 - bits)


def count_runs(corpus: DataFrame, ranges: int, bits: int) -> DataFrame:
    """For each block and hash range the corpus counts of the block's distinct runs, in the order of their hashes."""
    width = (1 << bits) // ranges + 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.array([i * width for i in range(ranges)], np.uint64)
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                words, _, sizes = _tokens(row)
                runs, at = np.unique(word_runs(words, sizes, bits), return_inverse=True)
                learnt = np.tile(np.repeat(np.array(row["learn"], bool), sizes), 2)
                counts = np.bincount(at[learnt], minlength=len(runs)).astype(np.uint32)
                cuts = np.append(np.searchsorted(runs, edges), len(runs))
                own = [(k, slice(a, b)) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]
                yield pa.RecordBatch.from_pydict({
                    "range": pa.array([k for k, _ in own], pa.int32()), "block": pa.array([row["block"]] * len(own), pa.int64()),
                    "steps": [_rising_bytes(runs[x]) for _, x in own], "counts": [_bytes_of(counts[x]) for _, x in own],
                })

    def total(table: pa.Table) -> pa.Table:
        parts = [_rising_numbers(x.as_py()) for x in table["steps"]]
        counts = np.concatenate([_numbers(x.as_py(), np.uint32) for x in table["counts"]])
        runs, at = np.unique(np.concatenate(parts), return_inverse=True)
        sums = np.bincount(at, counts, len(runs)).astype(np.int64)[at]
        cuts = np.cumsum([len(x) for x in parts])[:-1]
        return pa.table({"range": table["range"], "block": table["block"], "counts": pa.array([_bytes_of(x) for x in np.split(sums, cuts)], pa.binary())})

    needed = corpus.select("block", "words", "dictionary", "classes", "sizes", "learn")
    pieces = needed.mapInArrow(cut, "range int, block long, steps binary, counts binary")
    return pieces.groupBy("range").applyInArrow(total, "range int, block long, counts binary")


def row_bits(tokens: int) -> int:
    """Weight rows, as a power of two: they grow with the fourth root of the corpus, 16,384 for 20 million tokens."""
    return 8 + tokens.bit_length() // 4


def features(words: np.ndarray, classes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Four hashed features of each token, from the up to three words before it in its text."""
    back = _look_back(sizes)
    one, two, three = (back(classes.astype(np.uint64), k) for k in (1, 2, 3))
    keys = (back(words, 1), one * np.uint64(64) + two + np.uint64(1 << 20), one * np.uint64(64) + three + np.uint64(2 << 20), two * np.uint64(64) + three + np.uint64(3 << 20))
    return np.stack([mix(k) for k in keys], 1)


def weight_rows(hashed: np.ndarray, classes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows of each token's features for predicting its class, and those for its shelf once the class is known."""
    within = (hashed + classes.astype(np.uint64)[:, None]) * np.uint64(BASE)
    return tuple((x >> np.uint64(64 - bits)).astype(np.uint16 if bits <= 16 else np.int32) for x in (hashed, within))


def class_odds(weights: np.ndarray, rows: np.ndarray, usual: np.ndarray) -> np.ndarray:
    """Log-probabilities of all classes (or shelves) for some tokens; without any weights they follow ``usual``."""
    logits = usual.copy()
    for k in range(rows.shape[1]):
        logits += weights[rows[:, k]]
    logits -= logits.max(1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(1, keepdims=True))


class Trainer:
    """Stochastic gradient steps on one softmax, each weight with its own step size."""

    def __init__(self, bits: int, outcomes: int, rate: float = 0.04) -> None:
        self.rate = rate
        self.weights = np.zeros((1 << bits, outcomes), np.float32)
        self.past = np.full_like(self.weights, 1e-2)
        self.seen = np.zeros(1 << bits, np.int64)

    def learn(self, rows: np.ndarray, classes: np.ndarray, usual: np.ndarray, kinds: np.ndarray) -> None:
        """Learn the outcomes ``classes``, which come as often as ``usual`` says in the row that ``kinds`` names."""
        for at in range(0, len(rows), BATCH):
            own, right = rows[at : at + BATCH], classes[at : at + BATCH]
            error = np.exp(class_odds(self.weights, own, usual[kinds[at : at + BATCH]]))
            error[np.arange(len(own)), right] -= 1
            for k in range(own.shape[1]):
                order = np.argsort(own[:, k], kind="stable")
                sorted_rows = own[order, k]
                first = np.flatnonzero(np.concatenate([[True], sorted_rows[1:] != sorted_rows[:-1]]))
                which, slope = sorted_rows[first], np.add.reduceat(error[order], first)
                self.past[which] += slope * slope
                self.weights[which] -= self.rate * slope / np.sqrt(self.past[which])
                self.seen[which] += np.diff(np.append(first, len(order)))


def _tokens(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    numbers = _numbers(row["words"], np.uint32)
    words, classes = _rising_numbers(row["dictionary"])[numbers], np.frombuffer(row["classes"], np.uint8)[numbers]
    return words, classes, np.frombuffer(row["sizes"], np.int64)


def usual_odds(totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Logarithms of how often each class comes (one row), and each shelf within each class."""
    counts = (totals.sum(0) + 1.0).reshape(CLASSES, SHELVES)
    return np.log(counts.sum(1, keepdims=True).T).astype(np.float32), np.log(counts).astype(np.float32)


def outcomes(words: np.ndarray, classes: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], ...]:
    """What each softmax is to predict for each token, with the row of its usual odds."""
    return (classes, np.zeros(len(classes), np.int64)), (cells(words, classes) % SHELVES, classes)


def train(corpus: DataFrame, totals: np.ndarray, bits: int, parts: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """One pass of gradient steps over all learnt texts; weights are averaged by how often each task used them.

    Returns the weights of the class softmax, then those of the shelf softmax.
    """
    size, usual = (1 << bits) // parts, usual_odds(totals)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainers = Trainer(bits, CLASSES), Trainer(bits, SHELVES)
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                words, classes, sizes = _tokens(row)
                learnt = np.repeat(np.array(row["learn"], bool), sizes)
                rows = weight_rows(features(words, classes, sizes)[learnt], classes[learnt], bits)
                for trainer, own, often, (right, kinds) in zip(trainers, rows, usual, outcomes(words[learnt], classes[learnt]), strict=True):
                    trainer.learn(own, right, often, kinds)
        for k, trainer in enumerate(trainers):
            if trainer.seen.any():
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array(range(k * parts, (k + 1) * parts), pa.int32()),
                    "weights": [_bytes_of(x.astype(np.float16).reshape(-1)) for x in np.split(trainer.weights, parts)],
                    "seen": [_bytes_of(x) for x in np.split(trainer.seen, parts)],
                })

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for part, weights, seen in zip(*(batch.column(c).to_pylist() for c in ("part", "weights", "seen")), strict=True):
                held = sums.setdefault(part, [np.zeros((size, CLASSES if part < parts else SHELVES)), np.zeros((size, 1))])
                times = _numbers(seen, np.int64)[:, None]
                held[0] += _numbers(weights, np.float16).reshape(size, -1) * times.astype(float)
                held[1] += times
        for part, (scaled, seen) in sums.items():
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "weights": [(scaled / np.maximum(seen, 1)).astype(np.float32).tobytes()]})

    needed = corpus.select("words", "dictionary", "classes", "sizes", "learn")
    trained = needed.mapInArrow(fit, "part int, weights binary, seen binary").repartition(2 * parts, "part").mapInArrow(add, "part int, weights binary")
    weights = np.zeros((1 << bits, CLASSES), np.float32), np.zeros((1 << bits, SHELVES), np.float32)
    for row in trained.collect():
        at = row.part % parts * size
        weights[row.part // parts][at : at + size] = np.frombuffer(row.weights, np.float32).reshape(size, -1)
    return weights


def score_texts(documents: DataFrame) -> DataFrame:
    """Score every text of ``documents (doc_id, text, learn)`` by a model of those with ``learn``.

    Words are lower-cased (A-Z) runs without white space, and each text closes with an end
    token; null and empty texts are that token alone. Returns for each row ``doc_id,
    n_tokens, n_known`` (tokens that occur in learnt texts), ``train_tokens, base_score``
    (log10 probability by add-one word frequencies) and ``score`` (by the model). An
    unseen word has the weight of one occurrence, on its shelf as in the base. A run in a
    learnt text is judged by its other occurrences, so that learnt texts and others compare.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "language-model")
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce("learn", F.lit(False)).alias("learn"))
    corpus = scratch.store(encode_corpus(rows))
    entries = corpus.agg(F.sum(F.length("classes"))).first()[0] or 0
    counts = scratch.store(count_words(corpus, max(1, entries // RANGE_WORDS)))
    size = corpus.agg(F.sum("tokens")).first()[0] or 0
    bits, hash_bits = row_bits(size), run_bits(size)
    runs = scratch.store(count_runs(corpus, max(1, 2 * size // RANGE_RUNS), hash_bits))
    totals = np.zeros(2 * CLASSES * SHELVES, np.int64)
    for place, n in counts.where("block is null").select(F.posexplode("totals")).groupBy("pos").agg(F.sum("col")).collect():
        totals[place] = n
    totals = totals.reshape(2, -1)
    shared = spark.sparkContext.broadcast((train(corpus, totals, bits), totals))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, totals = shared.value
        tokens, distinct = totals.sum(1).tolist()
        texts = int(totals[0, END_CLASS * SHELVES : (END_CLASS + 1) * SHELVES].sum())
        within, usual = np.log10(totals.sum(0) + 1.0), usual_odds(totals)
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                words, classes, sizes = _tokens(row)
                sums = np.concatenate([_numbers(x["counts"], np.int64) for x in sorted(row["found"], key=lambda x: x["range"])])
                known = sums[_numbers(row["words"], np.uint32)]
                seen = np.log10(known + 1.0)
                own = cells(words, classes)
                odds = np.zeros(len(words))
                hashed = weight_rows(features(words, classes, sizes), classes, bits)
                for own_weights, rows, often, (right, kinds) in zip(weights, hashed, usual, outcomes(words, classes), strict=True):
                    for a in range(0, len(words), BATCH):
                        part = class_odds(own_weights, rows[a : a + BATCH], often[kinds[a : a + BATCH]])
                        odds[a : a + BATCH] += part[np.arange(len(part)), right[a : a + BATCH]]
                chance = np.exp(odds) * 10 ** (seen - within[own])
                _, at = np.unique(word_runs(words, sizes, hash_bits), return_inverse=True)
                sums = np.concatenate([_numbers(x["counts"], np.int64) for x in sorted(row["runs"], key=lambda x: x["range"])])
                two, three = np.split(sums[at], 2)
                learnt, back = np.repeat(np.array(row["learn"], bool), sizes), _look_back(sizes)
                for count, shorter, prior in ((two, known, PRIOR[0]), (three, two, PRIOR[1])):
                    chance = (count - learnt + prior * chance) / (back(shorter, 1, texts) - learnt + prior)
                first = np.cumsum(sizes) - sizes
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "n_tokens": sizes, "n_known": np.add.reduceat((known > 0).astype(np.int64), first),
                    "train_tokens": np.full(len(sizes), tokens), "base_score": np.add.reduceat(seen - np.log10(tokens + distinct + 1.0), first),
                    "score": np.add.reduceat(np.log10(chance), first),
                })

    of_block = lambda table, name: table.groupBy("block").agg(F.collect_list(F.struct("range", "counts")).alias(name))
    needed = corpus.select("block", "doc_ids", "learn", "sizes", "words", "dictionary", "classes")
    needed = needed.join(of_block(counts.where("block is not null"), "found"), "block").join(of_block(runs, "runs"), "block")
    return needed.mapInArrow(score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
