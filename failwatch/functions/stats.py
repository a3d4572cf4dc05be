"""Exact order statistics that scale with the number of distinct values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failwatch.functions.frames import join_null_safe
from failwatch.functions.ordering import running_sums


def exact_median(df: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """Interpolated median of ``value`` per ``keys`` group, NULLs ignored.

    Instead of buffering every value of a group in one task, the rows are first
    reduced to a (group, value, count) frequency table with a map-side
    combined aggregation. Running counts over that table come from
    range-partitioned windows, so even a group with very many distinct values
    is spread over many tasks.
    The result has one row per group with at least one non-NULL value.
    """
    freq = (df.where(F.col(value).isNotNull())
            .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n")))
    cum = running_sums(freq, keys, value, ["_n"])
    totals = cum.groupBy(*keys).agg(F.sum("_n").alias("_tot"))
    cum = join_null_safe(cum, totals, keys, "inner") if keys else (
        cum.withColumn("_one", F.lit(1)).join(F.broadcast(totals.withColumn("_one", F.lit(1))), "_one").drop("_one"))
    cum = cum.withColumn("_lo", F.col("cum__n") - F.col("_n"))
    # Zero-based positions of the two middle values.
    a = F.floor((F.col("_tot") - 1) / 2)
    b = F.floor(F.col("_tot") / 2)

    def covers(p):
        return (F.col("_lo") <= p) & (p < F.col("cum__n"))

    mid = cum.where(covers(a) | covers(b)).groupBy(*keys).agg(
        F.max(F.when(covers(a), F.col(value))).alias("_va"),
        F.max(F.when(covers(b), F.col(value))).alias("_vb"),
    )
    return mid.select(*keys, (F.col("_va") + (F.col("_vb") - F.col("_va")) * F.lit(0.5)).alias(out))
