"""The clean fail fact: the valid rows every report reads, and their rejects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from failwatch.schema import BUSINESS_COLUMNS, FAIL_COLUMNS, MAX_LAG, MIN_LAG


def is_clean() -> Column:
    """Shares > 0, price > 0 and lag in 1..10; a NULL in any of them fails.

    The predicate is plain comparisons, so it is pushed into the Parquet scan.
    """
    lag = F.col("settlement_lag_days")
    return ((F.col("quantity_failed") > 0) & (F.col("price_usd") > 0)
            & (lag >= MIN_LAG) & (lag <= MAX_LAG))


def clean_rows(raw: DataFrame) -> DataFrame:
    """The clean rows with their columns untouched (repeats kept)."""
    return raw.where(is_clean())


def slo_status(lag: Column) -> Column:
    return F.when(lag <= 1, "Green").when(lag <= 3, "Yellow").otherwise("Red")


def fail_severity(value: Column) -> Column:
    return (F.when(value >= 10000000, "Critical").when(value >= 1000000, "High")
            .when(value >= 100000, "Medium").otherwise("Low"))


def calendar_parts(df: DataFrame, date_col: str = "settlement_date") -> DataFrame:
    d = F.col(date_col)
    return df.withColumns({
        "week_start": F.trunc(d, "week"),
        "month_start": F.trunc(d, "month"),
        "year": F.year(d).cast("int"),
        "quarter": F.quarter(d).cast("int"),
    })


def build_clean(raw: DataFrame) -> DataFrame:
    """Clean fact: valid rows, the 20 business columns, tiers and calendar parts."""
    kept = clean_rows(raw).select(*BUSINESS_COLUMNS)
    kept = kept.withColumns({
        "slo_status": slo_status(F.col("settlement_lag_days")),
        "fail_severity": fail_severity(F.col("fail_value_usd")),
    })
    return calendar_parts(kept)


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Rows the clean rule drops, each with the first rule it breaks."""
    q, p, lag = F.col("quantity_failed"), F.col("price_usd"), F.col("settlement_lag_days")
    reason = (F.when(q.isNull() | (q <= 0), "quantity")
              .when(p.isNull() | (p <= 0), "price")
              .when(lag.isNull() | (lag < MIN_LAG) | (lag > MAX_LAG), "lag"))
    return (raw.select(*FAIL_COLUMNS).withColumn("reject_reason", reason)
            .where(F.col("reject_reason").isNotNull()))
