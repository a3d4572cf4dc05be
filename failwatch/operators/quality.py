"""Data-quality checks on raw and clean fail records.

Results are reported, never enforced: a failed check does not stop a load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from failwatch.functions.numeric import pct, round_half_away
from failwatch.schema import FAIL_COLUMNS, FAIL_KEY, MAX_LAG, MIN_LAG


def quality_audit(raw: DataFrame) -> DataFrame:
    """One-row profile of the raw rows before filtering.

    NULL price and NULL lag are not counted as defects, and shares <= 0 is not
    counted at all; the clean filter drops more than the audit reports.
    """
    lag = F.col("settlement_lag_days")
    return raw.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.countDistinct("ticker").alias("unique_tickers"),
        F.countDistinct("counterparty_id").alias("unique_counterparties"),
        F.countDistinct("settlement_date").alias("unique_dates"),
        F.count_if(F.col("quantity_failed").isNull()).alias("null_quantity"),
        F.count_if(F.col("price_usd") <= 0).alias("zero_or_neg_price"),
        F.count_if((lag < MIN_LAG) | (lag > MAX_LAG)).alias("invalid_lag"),
        F.min("settlement_date").alias("earliest_date"),
        F.max("settlement_date").alias("latest_date"),
    )


def integrity_checks(clean: DataFrame) -> DataFrame:
    """Three named counts over clean rows, from a single scan."""
    counts = clean.agg(
        F.count_if(F.col("ticker").isNull()).alias("t"),
        F.count_if(F.col("counterparty_id").isNull()).alias("c"),
        F.count_if(F.col("fail_value_usd") <= 0).alias("v"),
    )
    return counts.selectExpr(
        "stack(3, 'Records with missing ticker', t, 'Records with missing counterparty', c, "
        "'Records with zero fail value', v) as (check_name, failures)"
    ).select("check_name", F.col("failures").cast("bigint"))


def slo_summary(clean: DataFrame) -> DataFrame:
    """Rows, share of rows and value (billions) per SLO status."""
    g = clean.groupBy("slo_status").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("fail_value_usd").alias("_value"))
    total = F.sum("records").over(Window.partitionBy())
    return g.select(
        "slo_status", "records",
        round_half_away(pct(F.col("records"), total), 2).alias("pct_of_total"),
        round_half_away(F.col("_value") / F.lit(1e9), 2).alias("fail_value_billions"),
    )


def missing_trading_days(fails: DataFrame, calendar: DataFrame) -> DataFrame:
    """Trading days on which no fail record (valid or not) exists."""
    seen = fails.select(F.col("settlement_date").alias("trading_date")).distinct()
    return calendar.join(seen, "trading_date", "left_anti").select(F.col("trading_date").alias("missing_date"))


def repeated_fail_keys(raw: DataFrame) -> DataFrame:
    """Keys delivered more than once, with exact-repeat and restatement counts.

    Rows are first reduced to distinct versions with their multiplicity, then
    to keys; both steps combine map-side before shuffling.
    """
    keyed = raw.where(F.col("ticker").isNotNull() & F.col("counterparty_id").isNotNull())
    versions = keyed.groupBy(*FAIL_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_key = versions.groupBy(*FAIL_KEY).agg(
        F.sum("_n").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_versions"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    return per_key.where(F.col("total_rows") >= 2).select(
        *FAIL_KEY, F.col("total_rows").cast("bigint"), F.col("distinct_versions").cast("bigint"),
        "first_received_at", "last_received_at")


def unknown_reference_keys(fails: DataFrame, securities: DataFrame, counterparties: DataFrame) -> DataFrame:
    """Tickers and counterparty ids of fail rows that no dimension row matches."""
    tick = (fails.where(F.col("ticker").isNotNull()).groupBy("ticker").agg(F.count(F.lit(1)).alias("rows"))
            .join(securities.select("ticker"), "ticker", "left_anti")
            .select(F.lit("ticker").alias("key_type"), F.col("ticker").alias("key_value"), "rows"))
    cps = (fails.where(F.col("counterparty_id").isNotNull()).groupBy("counterparty_id")
           .agg(F.count(F.lit(1)).alias("rows"))
           .join(counterparties.select("counterparty_id"), "counterparty_id", "left_anti")
           .select(F.lit("counterparty").alias("key_type"), F.col("counterparty_id").alias("key_value"), "rows"))
    return tick.unionByName(cps)
