"""Running totals and ranks in a per-key order without one task per key.

A window with an ORDER BY puts each whole PARTITION BY group (or, without
PARTITION BY, the whole table) into one task. Here rows are instead range
partitioned on (keys, order column), so one key's rows may span many ranges.
Each range's totals per key form a small table, whose running offsets are
broadcast back; windows then run only inside one range. The range-partitioned
frame is checkpointed so that its partition numbers stay fixed while both
branches read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from failwatch.functions.frames import join_null_safe
from failwatch.session import checkpoint_root

# Range partitions per core of the cluster.
RANGES_PER_CORE = 2


def running_sums(df: DataFrame, keys: list[str], order: str, weights: list[str], descending: bool = False,
                 ranges: int | None = None) -> DataFrame:
    """Add ``cum_<w>``: the sum of ``w`` over rows of the same keys up to this row.

    ``df`` must hold one row per (keys, order value) with a non-NULL order
    value, so the order is total within each key. ``ranges`` defaults to a
    small multiple of the cluster's cores.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    ranges = ranges or max(2, spark.sparkContext.defaultParallelism * RANGES_PER_CORE)
    o = F.col(order).desc() if descending else F.col(order).asc()
    key_order = [F.col(k).asc_nulls_first() for k in keys]
    ranged = (df.repartitionByRange(ranges, *key_order, o)
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    totals = ranged.groupBy("_pid", *keys).agg(*[F.sum(w).alias(f"_t_{w}") for w in weights])
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *keys, *[F.coalesce(F.sum(f"_t_{w}").over(before), F.lit(0)).alias(f"_o_{w}")
                                             for w in weights])
    joined = join_null_safe(ranged, offsets, ["_pid", *keys], "inner")
    inside = (Window.partitionBy("_pid", *keys).orderBy(o)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return joined.select(*df.columns, *[(F.col(f"_o_{w}") + F.sum(w).over(inside)).alias(f"cum_{w}")
                                        for w in weights])


def rank_desc(groups: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """SQL ``rank()`` of ``value`` descending (NULLs last) within ``keys``.

    rank = 1 + rows of the same keys with a greater value; NULL values share
    the rank after every non-NULL value.
    """
    checkpoint_root(groups.sparkSession)
    groups = groups.checkpoint(eager=True)
    freq = (groups.where(F.col(value).isNotNull())
            .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n")))
    cum = running_sums(freq, keys, value, ["_n"], descending=True)
    ranks = cum.select(*keys, value, (F.col("cum__n") - F.col("_n") + 1).cast("int").alias(out))
    non_null = freq.groupBy(*keys).agg(F.sum("_n").alias("_nn"))
    ranked = join_null_safe(groups, ranks, [*keys, value])
    if keys:
        ranked = join_null_safe(ranked, non_null, keys)
    else:
        ranked = (ranked.withColumn("_one", F.lit(1))
                  .join(F.broadcast(non_null.withColumn("_one", F.lit(1))), "_one", "left").drop("_one"))
    null_rank = (F.coalesce(F.col("_nn"), F.lit(0)) + 1).cast("int")
    return ranked.withColumn(out, F.coalesce(F.col(out), null_rank)).drop("_nn")
