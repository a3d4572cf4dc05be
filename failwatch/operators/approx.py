"""Approximate aggregates for volumes where exact answers are costly.

Both use fixed-size sketches that merge map-side, so their cost per group
does not grow with the group's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def daily_fail_rate_quantiles_approx(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate daily p50, p90 and p99 of row fail rates.

    ``percentile_approx`` returns actual values of the group whose rank error is
    at most 1 / ``accuracy`` of the group's size.
    """
    rates = clean.where(F.col("fail_rate_pct").isNotNull())
    g = rates.groupBy("settlement_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("fail_rate_pct", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return g.select("settlement_date", "rows", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_distinct_by_counterparty(fails: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct tickers and fail days per counterparty."""
    return (fails.where(F.col("counterparty_id").isNotNull()).groupBy("counterparty_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("ticker", rsd).alias("approx_tickers"),
        F.approx_count_distinct("settlement_date", rsd).alias("approx_days")))
