"""Exact nearest vectors by inner product, as tiled matrix products.

Vectors are packed into tiles. Each block of queries meets each tile once; the product of
the two matrices is cut down to the best ``k`` per query at once, and the short lists are
merged by query. Work grows with queries times vectors, memory with the tile size only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TILE_ROWS = 4096


def usable(vector: Column) -> Column:
    """Whether a vector is there, not empty, and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & finite, F.lit(False))


def best_in_tile(queries: np.ndarray, query_ids: np.ndarray, tile: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best rows of ``tile`` for each query: query ids, row ids and scores.

    Equal scores go to the smaller id; a query never meets the row of its own id. Whole
    numbers are multiplied exactly.
    """
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(tile).max(initial=0)) * queries.shape[1]
    if bound < 2**53:
        scores = (queries @ tile.T).astype(np.int64)
    else:
        whole = lambda x: np.array([[int(v) for v in row] for row in x], object).reshape(x.shape)
        exact = whole(queries) @ whole(tile).T
        scores = np.clip(exact, -(2**63) + 1, 2**63 - 1).astype(np.int64)
    order = np.argsort(ids, kind="stable")
    scores, ids = scores[:, order], ids[order]
    own = query_ids[:, None] == ids[None, :]
    scores[own] = np.iinfo(np.int64).min
    out = []
    for i, row in enumerate(scores):
        if len(row) > k:
            least = np.partition(row, len(row) - k)[len(row) - k]
            above = np.flatnonzero(row > least)
            best = np.concatenate([above, np.flatnonzero(row == least)[: k - len(above)]])
        else:
            best = np.arange(len(row))
        best = best[~own[i, best]]
        out.append((np.full(len(best), query_ids[i]), ids[best], row[best]))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 20, tile_rows: int = TILE_ROWS) -> DataFrame:
    """For each query the ``k`` vectors of the highest inner product: ``query_id, rank, vec_id, score``.

    Both inputs hold ``vec_id`` and ``vector`` (whole numbers as ``array<double>``); a
    query is not matched with the vector of its own ``vec_id``. Rank 1 is the best and
    equal scores go to the smaller ``vec_id``. A query meets only vectors of its own
    length. Rows with a null id or an unusable vector take no part. Of rows that repeat
    a ``vec_id``, each takes part by itself.
    """
    sides = []
    for side in (queries, vectors):
        rows = side.select("vec_id", "vector").where(usable(F.col("vector")) & F.col("vec_id").isNotNull())
        sides.append(rows.withColumn("length", F.size("vector")))
    many = max(1, -(-sides[0].count() // tile_rows)), max(1, -(-sides[1].count() // tile_rows))

    def pack(rows: DataFrame, tiles: int) -> DataFrame:
        tile = F.pmod(F.xxhash64("vec_id"), F.lit(tiles)).cast("int")
        return rows.groupBy("length", tile.alias("tile")).agg(F.collect_list(F.struct("vec_id", "vector")).alias("rows"))

    def spread(tiles: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))

    blocks = pack(sides[0], many[0]).select("length", F.col("tile").alias("block"), F.col("rows").alias("queries"), spread(many[1]).alias("tile"))
    tiles = pack(sides[1], many[1]).select("length", "tile", "rows", spread(many[0]).alias("block"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                sides = []
                for column in ("queries", "rows"):
                    rows = batch.column(column)[i].values
                    ids = rows.field("vec_id").to_numpy(zero_copy_only=False)
                    sides += [rows.field("vector").flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1), ids]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in best_in_tile(*sides, k)], ["query_id", "vec_id", "score"])

    found = blocks.join(tiles, ["length", "block", "tile"]).select("queries", "rows").mapInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
