"""Near-duplicate lines across all documents, by a deletion neighbourhood over words.

Two lines are alike if one word inserted, deleted or replaced turns one into the other.
Every line emits its variants with one word deleted, as hashed keys. Lines that replace a
word share the variant, the place of the deletion and the length; a line that lacks a
word equals a variant of the longer one. So within one key every line is alike to the
earliest, and a minimum per key finds each line's earliest match: no pairs are formed.

Variants cost one key a word. Only lines that share an exact half with another line can
have a match (a single edit leaves one half intact), so only those emit variants.

In scripts that put no spaces between words, each character counts as a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.llm.prefilter import rows_of
from tierflow.llm.scratch import Scratch
from tierflow.llm.words import BASE, INVERSE, SEPARATOR, Words, mix, slices, text_bytes, words_of

MIN_WORDS = 1
MIN_WORDS_ALIKE = 5
MIN_CHARACTERS_ALIKE = 12
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"


def line_words(lines: pa.Array) -> Words:
    """The words of each line; a character of an unspaced script is a word by itself."""
    if (text_bytes(lines)[0] >= 0xE0).any():
        lines = pc.replace_substring_regex(lines, UNSPACED, r" \1 ")
    return words_of(lines)


class LineWords:
    """Hashes of any run of words in a batch of lines, from prefix sums."""

    def __init__(self, words: Words) -> None:
        self.words = words
        n = len(words.hashes) + 1
        self.up, self.down = (np.multiply.accumulate(np.where(np.arange(n) == 0, 1, base).astype(np.uint64)) for base in (BASE, INVERSE))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hashes * self.up[:-1], dtype=np.uint64)])

    def run(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of words ``start`` up to ``end``, wherever in the batch they stand."""
        return (self.sums[end] - self.sums[start]) * self.down[start]

    def lines(self) -> np.ndarray:
        return mix(self.run(self.words.offsets[:-1], self.words.offsets[1:]))

    def halves(self) -> tuple[np.ndarray, np.ndarray]:
        """Keys of each line's opening and closing halves, in the two sizes that a match can share."""
        start, end = self.words.offsets[:-1], self.words.offsets[1:]
        n = end - start
        keys = []
        for side, size in ((1, n // 2), (1, (n - 1) // 2), (2, n - n // 2), (2, n - 1 - (n - 1) // 2)):
            run = self.run(start, start + size) if side == 1 else self.run(end - size, end)
            keys.append(mix(run + np.uint64(side)))
        return np.stack(keys, 1), n

    def variants(self) -> tuple[np.ndarray, np.ndarray]:
        """Line number and hash for each line with each one word deleted, in order."""
        start, end = self.words.offsets[:-1], self.words.offsets[1:]
        line = np.repeat(np.arange(len(start)), end - start)
        gone = np.arange(len(self.words.hashes))
        before = self.sums[gone] - self.sums[start[line]]
        after = (self.sums[end[line]] - self.sums[gone + 1]) * np.uint64(INVERSE)
        return line, mix((before + after) * self.down[start[line]])


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All lines of all texts, with the number of their text and their place in it (from 0)."""
    rows = [(text or "").split("\n") for text in texts.to_pylist()]
    sizes = np.array([len(x) for x in rows], np.int64)
    row = np.repeat(np.arange(len(rows)), sizes)
    place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return pa.array([line for x in rows for line in x], pa.large_string()), row, place


def _signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def line_table(documents: DataFrame, min_words: int, min_words_alike: int) -> DataFrame:
    """Every line of at least ``min_words`` words: ``doc_id, place, line, halves``."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                lines, row, place = split_lines(part.column("text"))
                known = LineWords(line_words(lines))
                halves, n = known.halves()
                kept = np.flatnonzero(n >= min_words)
                long = pc.greater_equal(pc.utf8_length(lines), MIN_CHARACTERS_ALIKE).to_numpy(zero_copy_only=False)
                keys = np.where((n[kept] >= min_words_alike) & long[kept], 4, 0)
                offsets = pa.array(np.concatenate([[0], np.cumsum(keys)]).astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id").take(pa.array(row[kept])),
                    pa.array(place[kept], pa.int32()),
                    _signed(known.lines()[kept]),
                    pa.ListArray.from_arrays(offsets, _signed(halves[kept[keys > 0]].reshape(-1))),
                ], ["doc_id", "place", "line", "halves"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    return rows.mapInArrow(describe, "doc_id long, place int, line long, halves array<long>")


def _texts_of(documents: DataFrame, lines: DataFrame) -> DataFrame:
    """The text of some ``(line, doc_id, place)``."""
    wanted = lines.groupBy("doc_id").agg(F.collect_list(F.struct("place", "line")).alias("wanted"))
    texts = rows_of(documents.select("doc_id", "text"), lines, "doc_id").withColumn("lines", F.split("text", "\n")).join(wanted, "doc_id")
    each = texts.select("doc_id", F.explode(F.transform("wanted", lambda w: F.struct(
        w["line"].alias("line"), w["place"].alias("place"), F.get("lines", w["place"]).alias("words")
    ))).alias("w"))
    return each.select(F.col("w.line").alias("line"), F.struct("doc_id", F.col("w.place").alias("place")).alias("first"), F.col("w.words").alias("words")).dropDuplicates(["line"])


def _variant_keys(near: DataFrame) -> DataFrame:
    """``key, line, first, whole``: hashed variants of each line; ``whole`` marks the line itself."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "words", 1 << 20):
                words = line_words(part.column("words"))
                known = LineWords(words)
                line, shorter = known.variants()
                n = np.diff(words.offsets)
                place = np.arange(len(line)) - words.offsets[line]
                replaced = mix(shorter + (place * 65_537 + n[line] + 1).astype(np.uint64))
                new = np.concatenate([[True], (shorter[1:] != shorter[:-1]) | (line[1:] != line[:-1])])[: len(line)]
                rows = np.concatenate([line, line[new], np.arange(len(n))])
                keys = np.concatenate([replaced, shorter[new], known.lines()])
                kind = np.repeat([0, 1, 2], [len(line), int(new.sum()), len(n)])
                taken = pa.array(rows)
                yield pa.RecordBatch.from_arrays(
                    [_signed(keys), part.column("line").take(taken), part.column("first").take(taken), pa.array(kind, pa.int8())],
                    ["key", "line", "first", "kind"],
                )

    return near.select("line", "first", "words").mapInArrow(emit, "key long, line long, first struct<doc_id:long,place:int>, kind byte")


def one_word_apart(left: str, right: str) -> bool:
    """Whether at most one inserted, deleted or replaced word parts two lines; case of A-Z aside."""
    a, b = line_words(pa.array([left])).hashes.tolist(), line_words(pa.array([right])).hashes.tolist()
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return len(b) - len(a) <= 1 and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS, min_words_alike: int = MIN_WORDS_ALIKE) -> DataFrame:
    """``doc_id, place`` of every line that an earlier line equals or is alike to.

    Lines are ordered by ``doc_id``, then by place in the text (from 0). Lines of fewer
    than ``min_words`` words are never repeated lines, and blank lines never are; from
    ``min_words_alike`` words and ``MIN_CHARACTERS_ALIKE`` characters on, one word may differ. Documents without an id or text have no lines.
    """
    scratch = Scratch(documents.sparkSession, "lines")
    lines = line_table(documents, min_words, min_words_alike)
    first = F.min(F.struct("doc_id", "place")).alias("first")
    distinct = scratch.store(lines.groupBy("line").agg(first, F.first("halves").alias("halves")))

    # Only hashes move here, and the shared halves are stored by themselves before the rest moves.
    halves = distinct.select("line", F.explode(F.array_distinct("halves")).alias("half"))
    shared = halves.groupBy("half").agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a <> b").select("half")
    candidates = halves.join(scratch.store(shared), "half", "left_semi").select("line").distinct()
    places = distinct.select("line", "first.*").join(candidates, "line", "left_semi")
    near = scratch.store(_texts_of(documents, scratch.store(places)))

    keys = scratch.store(_variant_keys(near))
    earliest = lambda kinds: F.min(F.when(F.col("kind").isin(kinds), F.struct("first", "line")))
    groups = (
        keys.groupBy("key")
        .agg(earliest([0]).alias("replaced"), earliest([1]).alias("longer"), earliest([2]).alias("whole"), F.min("line").alias("a"), F.max("line").alias("b"))
        .where("a <> b")
    )
    match = F.when(F.col("kind") == 0, F.col("replaced")).when(F.col("kind") == 1, F.col("whole")).otherwise(F.col("longer"))
    found = (
        keys.join(scratch.store(groups.drop("a", "b")), "key")
        .select("line", "first", match.alias("match"))
        .where("match is not null and match.first < first")
        .groupBy("line")
        .agg(F.min("match").alias("match"))
        .select("line", F.col("match.line").alias("earlier"))
    )
    texts = near.select("line", "words")

    @F.arrow_udf("boolean")
    def verified(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([one_word_apart(a, b) for a, b in zip(left.to_pylist(), right.to_pylist(), strict=True)], pa.bool_())

    alike = (
        found.join(texts, "line")
        .join(texts.select(F.col("line").alias("earlier"), F.col("words").alias("other")), "earlier")
        .where(verified("words", "other"))
        .select("line", F.lit(True).alias("alike"))
    )
    verdicts = distinct.select("line", "first").join(scratch.store(alike), "line", "left")
    gone = F.col("alike").isNotNull() | (F.struct("doc_id", "place") != F.col("first"))
    return lines.select("doc_id", "place", "line").join(verdicts, "line").where(gone).select("doc_id", "place")


def drop_repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS, min_words_alike: int = MIN_WORDS_ALIKE) -> DataFrame:
    """All documents, with repeated lines taken out of ``text`` and counted in ``lines_dropped``.

    See :func:`repeated_lines`. Every document stays, even if nothing of its text does;
    null texts stay null and other columns are untouched, but one named
    ``lines_dropped`` is replaced. Rows that share a ``doc_id`` count as copies of one
    document: their lines at the same places stay or go together.
    """
    mark = max(documents.columns, key=len) + "_gone"  # longer than any column, so no column has this name
    gone = repeated_lines(documents, min_words, min_words_alike).groupBy("doc_id").agg(F.collect_set("place").alias(mark))
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains(F.col(mark), i))
    return (
        documents.join(gone, "doc_id", "left")
        .withColumn("text", F.when(F.col(mark).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
        .withColumn("lines_dropped", F.coalesce(F.size(mark), F.lit(0)).cast("long"))
        .select(*[c for c in documents.columns if c != "lines_dropped"], "lines_dropped")
    )
