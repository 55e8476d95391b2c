"""Spans of text that stand in an earlier place already, found by a depth-limited radix sort.

Every place where ``length`` bytes can start is a suffix, sorted by its first ``length``
bytes only: suffixes that still share a group at that depth are exactly the repeated windows.
The sort goes from the most significant digit on, in a few passes. A window's most
significant bytes are its piece with the least hash, which equal windows have at the same
place; each pass takes a longer piece, the last one the whole window. Neighbouring windows
mostly share their piece and travel as one stretch of text, so a pass moves one row for
dozens of windows. After a pass,

* windows whose piece occurs once are unique and drop out;
* of equal stretches only the earliest can hold first occurrences, all others are repeats;
* the earliest stretches whose piece also occurs in a different stretch go on to the next pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierflow.llm.raw import raw_bytes, raw_slices
from tierflow.llm.scratch import Scratch
from tierflow.llm.words import BASE, INVERSE, mix

BLOCK = 1 << 20
CODES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, (2, 256), np.uint64)
ROW = "piece long, stretch long, doc long, place long, windows long, repeated boolean"
FIRST = -(2**63)


class Stretches(NamedTuple):
    """Runs of neighbouring windows whose least piece lies at one place."""

    piece: np.ndarray
    stretch: np.ndarray
    start: np.ndarray
    windows: np.ndarray


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _least(hashes: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    span = 1
    while span * 2 <= width:
        hashes, span = np.minimum(hashes[:-span], hashes[span:]), span * 2
    rest = width - span
    return np.minimum(hashes[:-rest], hashes[rest:]) if rest else hashes


def stretches(data: np.ndarray, bounds: np.ndarray, length: int, piece: int) -> Stretches:
    """Cut the windows of some values, given end to end, into stretches; windows stay within a value."""
    found = []
    for at in range(0, max(len(data) - length + 1, 0), BLOCK):
        part = data[at : at + BLOCK + length - 1]
        up, down = (_powers(base, BLOCK + length)[: len(part) + 1] for base in (BASE, INVERSE))
        sums = np.zeros((2, len(part) + 1), np.uint64)
        for total, codes in zip(sums, CODES, strict=True):
            np.cumsum(codes[part] * up[: len(part)], out=total[1:])
        pieces = mix((sums[0, piece:] - sums[0, :-piece]) * down[: len(part) - piece + 1])
        least = _least(pieces, length - piece + 1)
        inside = np.ones(len(least) + 1, bool)
        for edge in bounds[np.searchsorted(bounds, at, "right") : np.searchsorted(bounds, at + len(part))] - at:
            inside[max(edge - length + 1, 0) : edge] = False
        inside[-1] = False
        new = np.ones(len(least), bool)
        # The place of the least piece moves when its value changes or a window leaves it behind.
        new[1:] = (least[1:] != least[:-1]) | (pieces[: len(least) - 1] == least[:-1]) | ~inside[:-2]
        start = np.flatnonzero(new & inside[:-1])
        stops = np.flatnonzero(new | ~inside[:-1])
        after = np.append(stops, len(least))[np.searchsorted(stops, start, "right")]
        whole = mix((sums[1, after - 1 + length] - sums[1, start]) * down[start])
        found.append(Stretches(least[start], whole, start + at, after - start))
    if not found:
        return Stretches(*(np.zeros(0, kind) for kind in (np.uint64, np.uint64, np.int64, np.int64)))
    return Stretches(*(np.concatenate(x) for x in zip(*found, strict=True)))


def _fold(rows: list[np.ndarray]) -> np.ndarray:
    """Which rows repeat an earlier one of the same piece and stretch; rows are (piece, stretch, doc, place)."""
    order = np.lexsort(rows[::-1])
    piece, stretch, doc, place = (x[order] for x in rows)
    new = np.ones(len(order), bool)
    new[1:] = (piece[1:] != piece[:-1]) | (stretch[1:] != stretch[:-1])
    first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    repeated = np.empty(len(order), bool)
    repeated[order] = (doc != doc[first]) | (place != place[first])
    return repeated


def _sort_pass(texts: DataFrame, length: int, piece: int, scratch: Scratch, keep: bool) -> DataFrame:
    """One pass over ``texts (doc, place, text)``: stretches that repeat, and those that stay ``open``.

    With ``keep``, each row carries its stretch's text to the next pass.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = []
            for part in raw_slices(batch, "text"):
                data, bounds = raw_bytes(part.column("text"))
                found = stretches(data, bounds, length, piece)
                row = np.searchsorted(bounds, found.start, "right") - 1
                doc, place = (part.column(c).to_numpy()[row] for c in ("doc", "place"))
                columns = [found.piece.view(np.int64), found.stretch.view(np.int64), doc, place + found.start - bounds[row], found.windows]
                if keep:
                    ends = found.start + found.windows + length - 1
                    raw = data.tobytes()
                    columns.append(np.array([raw[i:j] for i, j in zip(found.start, ends, strict=True)], object))
                held.append(columns)
            if held:
                columns = [np.concatenate(x) for x in zip(*held, strict=True)]
                # Copies that one task reads are settled here, so a very frequent stretch moves as a few rows.
                columns.insert(5, _fold(columns[:4]))
                yield pa.record_batch([pa.array(x) if x.dtype != object else pa.array(x, pa.binary()) for x in columns], names=names)

    kind = ROW + (", text binary" if keep else "")
    names = [x.split()[0] for x in kind.split(", ")]
    rows = scratch.store(texts.select("doc", "place", "text").mapInArrow(cut, kind))
    fresh = rows.where("not repeated").drop("repeated")
    shared = fresh.groupBy("piece").agg(F.count(F.lit(1)).alias("n"), F.min("stretch").alias("a"), F.max("stretch").alias("b"))
    # Stored by themselves, so that the counted rows are gone from disk before the rows themselves move.
    shared = scratch.store(shared.where("n > 1").select("piece", (F.col("a") < F.col("b")).alias("differ")))
    earliest = F.rank().over(Window.partitionBy("piece", "stretch").orderBy("doc", "place")) == 1
    sorted_ = fresh.join(shared, "piece").withColumn("earliest", earliest)
    columns = ["doc", "place", "windows", *([F.when(F.col("earliest"), F.col("text")).alias("text")] if keep else [])]
    settled = sorted_.where("differ or not earliest").select(*columns, F.col("earliest").alias("open"))
    copies = rows.where("repeated").withColumn("earliest", F.lit(False)).select(*columns, F.lit(False).alias("open"))
    return settled.union(copies)


def _key(documents: DataFrame) -> list[Column]:
    """``doc``, the id, and ``place``, which counts bytes above a hash that tells texts with one id apart."""
    number = F.coalesce(F.col("doc_id").cast("long"), F.lit(FIRST))
    return [number.alias("doc"), F.shiftleft(F.hash(F.coalesce("text", F.lit(""))).cast("long"), 32).alias("place")]


def repeated_windows(documents: DataFrame, length: int = 100) -> DataFrame:
    """``doc, place, windows``: runs of windows of ``length`` bytes that start earlier too.

    ``place`` holds the first window's offset in its lower half. See :func:`drop_repeated_spans`.
    """
    spark = documents.sparkSession
    found = Scratch(spark, "repeated-windows")
    texts = documents.select(*_key(documents), F.col("text").cast("binary").alias("text"))
    lengths = [max(1, length * part // 6) for part in (2, 4, 5)] + [length]
    done = []
    for n, piece in enumerate(lengths):
        scratch = Scratch(spark, "suffix-pass")
        settled = found.store(_sort_pass(texts, length, piece, scratch, keep=n > 0))
        scratch.clear()
        done.append(settled.where("not open").select("doc", "place", "windows"))
        texts = settled.where("open")
        if n == 0:
            texts = found.store(_texts_of(documents, texts, length))
    out = done[0]
    for rows in done[1:]:
        out = out.union(rows)
    return out


def _by_document(rows: DataFrame) -> DataFrame:
    """Runs of windows gathered by document, which bounds their number; ``start`` counts bytes from its beginning."""
    start = F.col("place").bitwiseAND(0xFFFFFFFF)
    runs = F.struct(start.alias("start"), "windows")
    return rows.groupBy("doc", (F.col("place") - start).alias("tie")).agg(F.collect_set(runs).alias("runs"))


def _texts_of(documents: DataFrame, rows: DataFrame, length: int) -> DataFrame:
    """The text under each run of windows."""
    doc, tie = _key(documents)
    texts = documents.select(doc, tie.alias("tie"), F.col("text").cast("binary").alias("text")).join(_by_document(rows), ["doc", "tie"])
    run = texts.select("doc", "tie", "text", F.explode("runs").alias("run"))
    piece = F.substring("text", F.col("run.start").cast("int") + 1, F.col("run.windows").cast("int") + (length - 1))
    return run.select("doc", (F.col("tie") + F.col("run.start")).alias("place"), piece.alias("text"))


def drop_repeated_spans(documents: DataFrame, length: int = 100) -> DataFrame:
    """Take out every byte covered by ``length`` bytes that also start in an earlier place.

    Texts are read as UTF-8 bytes; a match never crosses rows, may overlap its earlier
    place, and is judged on the texts as given. Earlier means a smaller ``doc_id``, then a
    smaller offset. Per row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs taken
    out) and ``kept``, the bytes that stay. A null text is empty and a null id comes first.
    Rows that share an id are ordered by a hash of their texts; rows equal in both are one
    document stored twice and keep or lose the same.
    """
    doc, tie = _key(documents)
    spans = _by_document(repeated_windows(documents, length))
    rows = documents.select(F.col("doc_id"), doc, tie.alias("tie"), F.col("text").cast("binary").alias("text"))
    joined = rows.join(spans, ["doc", "tie"], "left").select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.col("runs.start").alias("starts"), F.col("runs.windows").alias("windows")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in raw_slices(batch, "text"):
                yield _cut(part, length)

    return joined.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def _cut(part: pa.RecordBatch, length: int) -> pa.RecordBatch:
    data, bounds = raw_bytes(part.column("text"))
    starts, windows = part.column("starts"), part.column("windows")
    row = np.repeat(np.arange(part.num_rows), starts.value_lengths().fill_null(0).to_numpy())
    begin = bounds[row] + starts.flatten().to_numpy()
    change = np.zeros(len(data) + 1, np.int32)
    np.add.at(change, begin, 1)
    np.add.at(change, begin + windows.flatten().to_numpy() + length - 1, -1)
    gone = np.cumsum(change[:-1]) > 0
    opens = gone.copy()
    opens[1:] &= ~gone[:-1]
    firsts = bounds[:-1][bounds[:-1] < len(data)]
    opens[firsts] = gone[firsts]
    removed, spans = (np.concatenate([[0], np.cumsum(x)])[bounds] for x in (gone, opens))
    kept, ends = data[~gone].tobytes(), bounds - removed
    return pa.record_batch(
        {
            "doc_id": part.column("doc_id"),
            "n_bytes": pa.array(np.diff(bounds)),
            "n_removed": pa.array(np.diff(removed)),
            "n_spans": pa.array(np.diff(spans)),
            "kept": pa.array([kept[i:j] for i, j in zip(ends[:-1], ends[1:], strict=True)], pa.binary()),
        }
    )
