"""Near-duplicate documents by the Jaccard similarity of their word shingles, exactly.

A grouped prefix join. Shingles are put in one global order, rare ones first; two similar
sets must share a shingle within their short openings (prefixes). Equal sets count as one
document, and sets of the same prefix and size as one group. Groups that meet in a prefix
shingle are filtered by size and position, then expanded, and their members verified:
first on small bitmaps that rule out most unlike pairs, then on the full sets.

Large clusters of copies would give a pair for every two members. Only links between
different components matter, so each prefix shingle first ties its groups to one hub, the
group that shares most of its prefix (typically the unedited original). What then still
lies in different components is compared pair by pair, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.llm.components import connected_components
from tierflow.llm.hashed import row_numbers
from tierflow.llm.prefilter import rows_of
from tierflow.llm.scratch import Scratch
from tierflow.llm.shingles import shingle_sets
from tierflow.llm.words import mix, slices

SLOT_BITS = 16
PARITY_WORDS = 16


def shingle_frequencies(documents: DataFrame, n: int) -> np.ndarray:
    """How many documents hold the shingles of each of 65,536 hash slots, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                hashes = shingle_sets(part.column("text"), n).hashes
                total += np.bincount((hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64), minlength=len(total))
        slot = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slot, pa.int32()), pa.array(total[slot])], ["slot", "n"])

    table = documents.select("text").mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.zeros(1 << SLOT_BITS, np.int64)
    frequencies[table["slot"].to_numpy()] = table["n"].to_numpy()
    return frequencies


def parities(hashes: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """1,024 bits for each set: whether an even or odd number of its hashes fall on each.

    A shingle that only one of two sets holds flips one bit, so two sets differ in at
    least as many shingles as their parities differ in bits.
    """
    bits = np.zeros(rows * PARITY_WORDS, np.uint64)
    word = (hashes >> np.uint64(6)) & np.uint64(PARITY_WORDS - 1)
    np.bitwise_xor.at(bits, row * PARITY_WORDS + word.astype(np.int64), np.uint64(1) << (hashes & np.uint64(63)))
    return bits


def describe_sets(documents: DataFrame, n: int, percent: int, frequencies: np.ndarray) -> DataFrame:
    """``doc_id, size, content, group, prefix, parity`` of each text.

    These are its number of shingles, checksums of the whole set and of size and prefix,
    the prefix itself, and the set's parities.
    """
    shared = documents.sparkSession.sparkContext.broadcast(frequencies)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, offsets = shingle_sets(part.column("text"), n)
                sizes, row = np.diff(offsets), row_numbers(offsets)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes), dtype=np.uint64)])
                order = np.argsort(shared.value[(hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)], kind="stable")
                order = order[np.argsort(row[order], kind="stable")]
                lengths = np.where(sizes > 0, sizes + 1 + (-percent * sizes) // 100, 0)
                ends = np.concatenate([[0], np.cumsum(lengths)])
                prefix = hashes[order][np.repeat(offsets[:-1] - ends[:-1], lengths) + np.arange(ends[-1])]
                opened = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(prefix), dtype=np.uint64)])
                group = mix(opened[ends[1:]] - opened[ends[:-1]] + sizes.astype(np.uint64))
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"),
                    pa.array(sizes, pa.int32()),
                    pa.array((sums[offsets[1:]] - sums[offsets[:-1]]).view(np.int64)),
                    pa.array(group.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(prefix.view(np.int64))),
                    pa.ListArray.from_arrays(
                        pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * PARITY_WORDS), pa.array(parities(hashes, row, len(sizes)).view(np.int64))
                    ),
                ], ["doc_id", "size", "content", "group", "prefix", "parity"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(describe, "doc_id long, size int, content long, group long, prefix array<long>, parity array<long>")


def _can_match(percent: int, size: Column, place: Column, other_size: Column, other_place: Column) -> Column:
    """Whether two sets whose first common shingle has these places can still be similar enough."""
    left = F.least(size - place, other_size - other_place)
    return left * (100 + percent) >= (size + other_size) * percent


def _may_be_similar(pairs: DataFrame, described: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose parities don't already show too many different shingles."""
    left = described.select(F.col("doc_id").alias("a"), F.col("size").alias("size"), F.col("parity").alias("left"))
    right = described.select(F.col("doc_id").alias("b"), F.col("size").alias("other_size"), F.col("parity").alias("right"))
    apart = F.aggregate(F.zip_with("left", "right", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    close = apart * (100 + percent) <= (F.col("size") + F.col("other_size")) * (100 - percent)
    return pairs.join(left, "a").join(right, "b").where(close).select("a", "b").distinct()


def _verified(pairs: DataFrame, described: DataFrame, documents: DataFrame, n: int, percent: int, scratch: Scratch) -> DataFrame:
    """The pairs ``(a, b)`` of documents whose full sets are similar enough; only their texts are read again."""
    own = Scratch(documents.sparkSession, "pairs")
    pairs = own.store(_may_be_similar(own.store(pairs), described, percent))
    ids = own.store(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    sets = own.store(_full_sets(rows_of(documents, ids, "doc_id"), n))
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    common = F.size(F.array_intersect("left", "right"))
    similar = common * (100 + percent) >= (F.size("left") + F.size("right")) * percent
    links = scratch.store(pairs.join(left, "a").join(right, "b").where(similar).select("a", "b"))
    own.clear()
    return links


def near_duplicates(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents``.

    Two documents are linked when their sets of distinct ``n``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100; ``component_id`` is the smallest
    ``doc_id`` that links reach. A text of fewer words is one shingle; one without words,
    or null, has none and is linked with nothing. Rows that share a ``doc_id`` are one
    document; a null ``doc_id`` gets a null component.
    """
    scratch = Scratch(documents.sparkSession, "near-duplicates")
    described = scratch.store(describe_sets(documents, n, percent, shingle_frequencies(documents, n)))
    used = described.where("size > 0 and doc_id is not null")
    sets = scratch.store(used.groupBy("size", "content", "group").agg(F.min("doc_id").alias("doc_id")))
    members = sets.select("group", "doc_id")
    groups = members.groupBy("group").agg(F.min("doc_id").alias("lead"), F.count("*").alias("n"))

    prefixes = used.groupBy("group").agg(F.first("size").alias("size"), F.first("prefix").alias("prefix"))
    places = prefixes.select("group", "size", F.posexplode("prefix").alias("place", "shingle"))
    shared = places.groupBy("shingle").agg(F.count("*").alias("groups"), F.min("size").alias("least")).where("groups > 1")
    smallest = F.greatest("least", F.ceil(F.col("size") * percent / 100))
    met = scratch.store(
        places.join(shared.select("shingle", "least"), "shingle")
        .where(_can_match(percent, F.col("size"), F.col("place"), smallest, F.lit(0)))
        .drop("least")
    )

    known = F.struct((F.col("shared") / F.col("size")).alias("share"), (-F.col("lead")).alias("order"), "group", "size", "place", "lead")
    rated = met.join(met.groupBy("group").agg(F.count("*").alias("shared")).join(groups, "group"), "group")
    hubs = rated.groupBy("shingle").agg(F.max(known).alias("hub"))
    tied = (
        met.join(hubs, "shingle")
        .where((F.col("group") != F.col("hub.group")) & _can_match(percent, F.col("size"), F.col("place"), F.col("hub.size"), F.col("hub.place")))
        .select("group", F.col("hub.lead").alias("b"))
        .union(groups.where("n > 1").select("group", F.col("lead").alias("b")))
        .distinct()
    )
    first_pairs = tied.join(members, "group").select(F.col("doc_id").alias("a"), "b").where("a <> b").distinct()

    links = _verified(first_pairs, described, documents, n, percent, scratch)
    components = connected_components(links, scratch)

    placed = scratch.store(
        members.join(met.select("group").union(groups.where("n > 1").select("group")).distinct(), "group")
        .join(components, F.col("doc_id") == F.col("node"), "left")
        .select("group", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    )
    more = _verified(_unsettled_pairs(met, placed, percent), described, documents, n, percent, scratch)
    if not more.isEmpty():
        components = connected_components(links.union(more), scratch)

    found = sets.select("size", "content", F.col("doc_id").alias("node")).join(components, "node", "left")
    found = found.select("size", "content", F.coalesce("component", "node").alias("component"))
    return (
        described.select("doc_id", "size", "content").join(found, ["size", "content"], "left")
        .select("doc_id", F.col("size").cast("long").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
    )


def _full_sets(documents: DataFrame, n: int) -> DataFrame:
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, offsets = shingle_sets(part.column("text"), n)
                lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "shingles"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(collect, "doc_id long, shingles array<long>")


def _unsettled_pairs(met: DataFrame, placed: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents in different components whose groups meet and can be similar enough.

    Within a shingle, the groups of the most common component needn't meet each other.
    """
    label = F.when(F.min("component") == F.max("component"), F.min("component")).alias("label")
    labelled = met.join(placed.groupBy("group").agg(label), "group")
    common = labelled.groupBy("shingle", "label").agg(F.count("*").alias("n")).groupBy("shingle").agg(
        F.max(F.when(F.col("label").isNotNull(), F.struct("n", "label"))).alias("top"), F.count("*").alias("labels"), F.max(F.col("label").isNull()).alias("mixed")
    )
    open_places = labelled.join(common.where("labels > 1 or mixed").select("shingle", F.col("top.label").alias("top")), "shingle")
    fields = ["group", "size", "place", "label"]
    one = open_places.where("label is null or label <> top").select("shingle", *fields)
    other = open_places.select("shingle", *[F.col(c).alias(f"other_{c}") for c in fields])
    pairs = (
        one.join(other, "shingle")
        .where((F.col("group") != F.col("other_group")) & ~F.coalesce(F.col("label") == F.col("other_label"), F.lit(False)))
        .where(_can_match(percent, *[F.col(c) for c in ("size", "place", "other_size", "other_place")]))
        .select(F.least("group", "other_group").alias("group"), F.greatest("group", "other_group").alias("other"))
        .distinct()
    )
    within = placed.groupBy("group").agg(label).where("label is null").select("group", F.col("group").alias("other"))
    right = placed.select(F.col("group").alias("other"), F.col("doc_id").alias("b"), F.col("component").alias("other_component"))
    expanded = pairs.union(within).join(placed, "group").join(right, "other").where("component <> other_component")
    return expanded.select(F.least("doc_id", "b").alias("a"), F.greatest("doc_id", "b").alias("b")).distinct()


def keep_one_of_each(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The documents without their near duplicates: the smallest ``doc_id`` of each component stays.

    Documents without words or ``doc_id`` all stay, and so do repeated rows of a kept ``doc_id``.
    """
    gone = near_duplicates(documents, n, percent).where("doc_id <> component_id").select("doc_id").distinct()
    return documents.join(gone, "doc_id", "left_anti").select(documents.columns)
