"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard follows from its key and the number of shards alone: no ring
table, no state. Going from n to n+1 shards moves about 1/(n+1) of the rows,
all of them into the new shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from failwatch.session import ship_package

# Rows of one shard are numbered in this many ranges of the key hash, each in a task of its own.
RANGES = 4096


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each unsigned 64-bit key, for ``shards`` >= 1."""
    key = keys.astype(np.uint64)
    shard = np.zeros(len(key), np.int64)
    jump = np.zeros(len(key), np.int64)
    moving = np.arange(len(key))
    while len(moving):
        shard[moving] = jump[moving]
        key[moving] = key[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        step = float(1 << 31) / ((key[moving] >> np.uint64(33)).astype(np.float64) + 1.0)
        jump[moving] = ((shard[moving] + 1) * step).astype(np.int64)
        moving = moving[jump[moving] < shards]
    return shard.astype(np.int32)


def shard_of(key: Column, shards: int) -> Column:
    """Column with the shard of a 64-bit key hash."""
    if shards < 1:
        raise ValueError("shards must be 1 or more")

    @pandas_udf("int")
    def assign(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(np.int64).view(np.uint64), shards))

    return assign(key)


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Shard and slot of every row, and its shard if one more were added.

    Returns id, size (UTF-8 bytes plus 1), text_crc32, shard, slot and
    grown_shard. Slots count from 0 within each shard without gaps, in the
    order of the key hash, then id and text; rows equal in all of these may
    swap slots. A NULL text has size 1 and the checksum of the empty text; a
    NULL id is a key of its own. An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    small = docs.select(F.col(f"`{id_col}`").alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(F.col(f"`{id_col}`")).alias("key"))
    placed = small.withColumns({"shard": shard_of(F.col("key"), shards), "grown_shard": shard_of(F.col("key"), shards + 1),
                                "range": F.pmod(F.shiftright("key", 20), F.lit(RANGES)).cast("int")})
    counts = placed.groupBy("shard", "range").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("shard", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    inside = Window.partitionBy("shard", "range").orderBy("key", "id", "text_crc32", "size")
    return (placed.withColumn("place", F.row_number().over(inside))
            .join(F.broadcast(first), ["shard", "range"])
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard",
                    (F.col("first") + F.col("place") - 1).cast("long").alias("slot"), "grown_shard"))
