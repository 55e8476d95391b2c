"""A small filter that spares large rows a shuffle before a selective join."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 23


def rows_of(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows of ``table`` whose ``key`` occurs in ``keys``, with the key in the type of ``keys``.

    A bitmap of hashed keys, always one megabyte, drops most other rows where they are
    read; a join drops the rest. With very many keys the bitmap fills up and the join does
    all the work, with the same result.
    """
    table = table.withColumn(key, F.col(key).cast(keys.schema[key].dataType))
    slot = F.pmod(F.xxhash64(key), F.lit(SLOTS)) + 1
    maps = keys.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")
    )
    held = np.zeros((SLOTS >> 15, 4096), np.uint8)
    for bucket, bits in maps.collect():
        held[bucket - 1] = np.frombuffer(bits, np.uint8)
    shared = table.sparkSession.sparkContext.broadcast(held.reshape(-1))

    @F.arrow_udf("boolean")
    def may_be_held(slots: pa.Array) -> pa.Array:
        at = slots.to_numpy(zero_copy_only=False) - 1
        return pa.array((shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    return table.where(f"{key} is not null").where(may_be_held(slot)).join(keys.select(key).distinct(), key, "left_semi")
