"""Exact deduplication of whole texts by Grace hashing.

Each task first folds the equal texts that it reads, so a text with very many copies
leaves a task as one row. The folded rows are dealt out by hash; within a partition they
are split into spill files by further hash bits, again and again, until a bucket fits an
open-addressing table that compares complete texts.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.llm.words import slices

TABLE_BYTES = 48 << 20
FAN_OUT_BITS = 4
SCHEMA = pa.schema({"text": pa.string(), "top": pa.int64(), "n": pa.int64()})
Row = tuple[str, int | None, int]


class TextTable:
    """An open-addressing hash table of texts with each one's largest id and row count."""

    def __init__(self) -> None:
        self.slots = [-1] * 1024
        self.hashes: list[int] = []
        self.rows: list[list] = []
        self.bytes = 0

    def _place(self, key: int, text: str) -> int:
        """The slot that holds ``text``, or the free one where it belongs."""
        mask = len(self.slots) - 1
        at = (key >> 24) & mask
        while (row := self.slots[at]) >= 0 and (self.hashes[row] != key or self.rows[row][0] != text):
            at = (at + 1) & mask
        return at

    def add(self, text: str, top: int | None, n: int) -> None:
        key = hash(text) & (2**64 - 1)
        at = self._place(key, text)
        if (found := self.slots[at]) >= 0:
            row = self.rows[found]
            row[1] = top if row[1] is None else row[1] if top is None else max(row[1], top)
            row[2] += n
            return
        self.slots[at] = len(self.rows)
        self.hashes.append(key)
        self.rows.append([text, top, n])
        self.bytes += len(text) + 200
        if len(self.rows) * 2 > len(self.slots):
            self.slots = [-1] * (4 * len(self.slots))
            mask = len(self.slots) - 1
            for i, own in enumerate(self.hashes):
                at = (own >> 24) & mask
                while self.slots[at] >= 0:
                    at = (at + 1) & mask
                self.slots[at] = i


def _batches(rows: list[list], limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[0])
        if size >= limit:
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*held, strict=True), SCHEMA, strict=True)], schema=SCHEMA)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*held, strict=True), SCHEMA, strict=True)], schema=SCHEMA)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[Row]:
    for batch in batches:
        for part in slices(batch, "text"):
            yield from zip(*(part.column(c).to_pylist() for c in ("text", "top", "n")), strict=True)


class _Spill:
    """One bucket's rows in an unnamed file of this task; it vanishes with the task."""

    def __init__(self) -> None:
        self.file = tempfile.TemporaryFile()
        self.writer = pa.ipc.new_stream(self.file, SCHEMA)
        self.held: list[list] = []
        self.size = 0

    def add(self, row: list) -> None:
        self.held.append(row)
        self.size += len(row[0])
        if self.size >= 1 << 20:
            self.flush()

    def flush(self) -> None:
        for batch in _batches(self.held):
            self.writer.write_batch(batch)
        self.held, self.size = [], 0

    def read(self) -> Iterator[pa.RecordBatch]:
        self.flush()
        self.writer.close()
        self.file.seek(0)
        yield from pa.ipc.open_stream(self.file)
        self.file.close()


def fold_equal_texts(rows: Iterator[Row], table_bytes: int = TABLE_BYTES, level: int = 0) -> Iterator[list]:
    """One ``[text, largest id, row count]`` for each distinct text, in bounded memory.

    When the table outgrows ``table_bytes``, it and the rows still to come go to spill
    files by the next bits of their hash, and each file is folded by itself.
    """
    table, spills = TextTable(), None
    for text, top, n in rows:
        if spills is None:
            table.add(text, top, n)
            if table.bytes > table_bytes and len(table.rows) > 1 and level * FAN_OUT_BITS < 24:
                spills = [_Spill() for _ in range(1 << FAN_OUT_BITS)]
                for row in table.rows:
                    spills[_bucket(row[0], level)].add(row)
                table = TextTable()
        else:
            spills[_bucket(text, level)].add([text, top, n])
    yield from table.rows
    for spill in spills or ():
        yield from fold_equal_texts(_rows(spill.read()), table_bytes, level + 1)


def _bucket(text: str, level: int) -> int:
    return hash(text) >> (level * FAN_OUT_BITS) & ((1 << FAN_OUT_BITS) - 1)


def exact_groups(documents: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row for each distinct text: ``text, keep_id, group_size``.

    ``keep_id`` is the largest ``doc_id`` among the rows that hold the text (null if none
    has an id) and ``group_size`` their number. A null text counts as empty.
    """

    def fold_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", table_bytes // 4):
                yield from _batches(fold_equal_texts(_rows(iter([part])), table_bytes))

    def fold_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list] = []
        for row in fold_equal_texts(_rows(batches), table_bytes):
            held.append(row)
            if len(held) >= 1000:
                yield from _batches(held)
                held = []
        yield from _batches(held)

    rows = documents.select(F.coalesce("text", F.lit("")).alias("text"), F.col("doc_id").alias("top"), F.lit(1).cast("long").alias("n"))
    kind = "text string, top long, n long"
    folded = rows.mapInArrow(fold_each, kind).repartition(F.xxhash64("text"))
    return folded.mapInArrow(fold_all, kind).select("text", F.col("top").alias("keep_id"), F.col("n").alias("group_size"))


def mark_exact_copies(documents: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Every document with ``text_sha256, keep_id, group_size, kept``; of equal texts the largest ``doc_id`` stays.

    All columns of ``documents`` remain; columns with the new names are replaced. Rows
    that repeat both text and ``doc_id`` are one document stored twice and share its fate.
    """
    sha = F.sha2(F.coalesce("text", F.lit("")), 256)
    groups = exact_groups(documents, table_bytes).select(sha.alias("text_sha256"), "keep_id", "group_size")
    return (
        documents.drop("keep_id", "group_size")
        .withColumn("text_sha256", sha)
        .join(groups, "text_sha256")
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
    )
