"""How text filters act together: what each one removes at every step of every order.

A document fails some of the filters, which makes a mask. Every mask stands for one wide
integer with a 64-bit field for each step of each order; a field holds 1 where the filter
of that step removes the document. Adding up these integers counts all steps of all orders
at once. Documents are first counted by mask, so a part adds up as many integers as it has
masks, however many documents it holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.llm.scratch import Scratch

FILTERS = "ABCDE"
FIELD_BITS = 64
SPACE = r"[\x20\x09-\x0D]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
SCHEMA = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS)


def text_failures(text: Column) -> list[Column]:
    """Whether a text fails the filters A to D; a null text is empty.

    A: it has under 100 words. B: under four fifths of its words are distinct. C: over a
    tenth of its characters are capitals A to Z. D: it holds one of ``#$%&*|``.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "")
    capitals = F.length(text) - F.length(F.translate(text, CAPITALS, ""))
    return [
        F.size(words) < 100,
        F.size(F.array_distinct(words)) * F.lit(100).cast("long") < F.size(words) * F.lit(80).cast("long"),
        capitals * F.lit(100).cast("long") > F.length(text) * F.lit(10).cast("long"),
        text.rlike(r"[#$%&*|]"),
    ]


def failure_masks(documents: DataFrame, part: str) -> DataFrame:
    """``doc_id, part, mask`` of every row of ``documents (doc_id, text, ...)``.

    Bit ``i`` of the mask is set if the document fails filter ``i`` of A to E. It fails E
    if a smaller ``doc_id`` has the same text; a row without an id never does. A null part
    is the empty string.
    """
    bits = [F.when(fails, F.lit(1 << i)).otherwise(F.lit(0)) for i, fails in enumerate(text_failures(F.col("text")))]
    # Texts are read once; what follows works on these narrow rows.
    rows = Scratch(documents.sparkSession, "filter-audit").store(
        documents.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
            sum(bits[1:], bits[0]).alias("mask"),
            F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"),
        )
    )
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copy = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False))
    mask = F.col("mask") + F.when(copy, F.lit(1 << 4)).otherwise(F.lit(0))
    return rows.join(first, "digest", "left").select("doc_id", "part", mask.alias("mask"))


def steps(filters: str = FILTERS) -> list[tuple[str, int]]:
    """Every order of the filters with every step's index; the position is the field's number."""
    return [("".join(order), i) for order in permutations(filters) for i in range(len(filters))]


def wide_integers(filters: str = FILTERS) -> list[int]:
    """By mask: 1 in the field of each step that removes such a document, and in one last field."""
    bit = {letter: 1 << i for i, letter in enumerate(filters)}
    fields = steps(filters)
    wide = []
    for mask in range(1 << len(filters)):
        removing = (
            n for n, (order, i) in enumerate(fields) if mask & bit[order[i]] and not any(mask & bit[x] for x in order[:i])
        )
        wide.append(sum(1 << FIELD_BITS * n for n in removing) + (1 << FIELD_BITS * len(fields)))
    return wide


def unpack(total: int, n: int) -> list[int]:
    """The first ``n`` fields of a sum of wide integers."""
    width = FIELD_BITS // 8
    data = total.to_bytes(width * n, "little")
    return [int.from_bytes(data[i : i + width], "little") for i in range(0, len(data), width)]


def audit_orders(masks: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Per part, order of the filters and step: what the step's filter does there.

    ``masks`` holds ``part, mask, good, toxic``, one row for each document; a null flag is
    false. Counts are of documents of the part: ``kept`` after the step, ``removed`` at it,
    ``redundant`` (fails the filter, but is gone already), ``unique_fails`` (fails no other
    filter), ``good_lost`` and ``toxic_lost`` among the removed ones, and ``shapley``, the
    filter's removals added up over all orders. Steps that remove nothing are listed too; a
    table without rows gives none.
    """
    flags = [F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]
    counted = masks.select("part", "mask", *flags).groupBy("part", "mask", "good", "toxic").agg(F.count(F.lit(1)).alias("n"))

    def unpack_part(rows: pd.DataFrame) -> pd.DataFrame:
        wide, fields = wide_integers(filters), steps(filters)

        def total(chosen: pd.DataFrame) -> list[int]:
            return unpack(sum(int(n) * wide[m] for m, n in zip(chosen["mask"], chosen["n"], strict=True)), len(fields) + 1)

        removed, good, toxic = total(rows), total(rows[rows["good"]]), total(rows[rows["toxic"]])
        return pd.DataFrame(_steps(rows["part"].iloc[0], fields, removed, good, toxic), columns=["part", "filter_order", "step", *COUNTS])

    return counted.groupBy("part").applyInPandas(unpack_part, SCHEMA)


def _steps(part: str, fields: list[tuple[str, int]], removed: list[int], good: list[int], toxic: list[int]) -> Iterator[tuple]:
    """Rows of one part. A filter that comes first removes all that fail it, and one that comes last what fails it alone."""
    fails, alone, shapley = {}, {}, {}
    for n, (order, i) in enumerate(fields):
        letter = order[i]
        shapley[letter] = shapley.get(letter, 0) + removed[n]
        if i == 0:
            fails[letter] = removed[n]
        if i == len(order) - 1:
            alone[letter] = removed[n]
    left = 0
    for n, (order, i) in enumerate(fields):
        letter = order[i]
        left = (left if i else removed[-1]) - removed[n]
        yield part, order, i + 1, left, removed[n], fails[letter] - removed[n], alone[letter], good[n], toxic[n], shapley[letter]
