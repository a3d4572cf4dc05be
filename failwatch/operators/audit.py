"""Audit of the upstream system's derived columns against recomputed ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from failwatch.operators.enrich import enrich_fail_records
from failwatch.schema import FAIL_KEY

DERIVED = ["sector", "market_cap_tier", "asset_class", "counterparty_type", "counterparty_size", "fail_value_usd", "fail_rate_pct",
           "days_failed_consecutive", "slo_breach", "threshold_flag", "regime_base_mult", "is_post_t1"]
VALUE_GAP_PER_SHARE = 0.01  # the upstream value uses the price before rounding
RATE_GAP = 0.00015
KINDS = ["differing", "only_upstream", "only_recomputed"]


def _disagreement(name: str, upstream: Column, recomputed: Column, shares: Column) -> Column:
    """Kind of disagreement between two values of a column, NULL if they agree."""
    agree = upstream == recomputed
    if name == "fail_value_usd":
        agree = F.abs(upstream - recomputed) <= VALUE_GAP_PER_SHARE * F.abs(shares)
    elif name == "fail_rate_pct":
        agree = F.abs(upstream - recomputed) <= RATE_GAP
    return (F.when(upstream.isNull() & recomputed.isNull(), None).when(recomputed.isNull(), "only_upstream")
            .when(upstream.isNull(), "only_recomputed").when(~agree, "differing"))


def value_disagreements(fails: DataFrame, securities: DataFrame, counterparties: DataFrame, calendar: DataFrame, regimes: DataFrame) -> DataFrame:
    """One row per fail record and derived column whose stored value is not the recomputed one.

    The stored values travel with their row through the recomputation, so repeated records are compared one by one.
    """
    stored = fails.withColumn("_stored", F.struct(*DERIVED))
    rows = enrich_fail_records(stored, securities, counterparties, calendar, regimes, keep=("_stored",))
    found = [F.struct(F.lit(name).alias("column_name"), _disagreement(name, F.col("_stored")[name], F.col(name), F.col("quantity_failed")).alias("kind"),
                      F.col("_stored")[name].cast("string").alias("upstream"), F.col(name).cast("string").alias("recomputed")) for name in DERIVED]
    return (rows.select(*FAIL_KEY, "received_at", F.explode(F.filter(F.array(*found), lambda d: d["kind"].isNotNull())).alias("d"))
            .select(*FAIL_KEY, "received_at", "d.*"))


def audit_summary(disagreements: DataFrame, rows: int) -> DataFrame:
    """Per derived column, how many of the ``rows`` records agree, differ, or have a value on one side only."""
    spark = disagreements.sparkSession
    counts = disagreements.groupBy("column_name").agg(*[F.count_if(F.col("kind") == k).alias(k) for k in KINDS])
    known = [F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(k) for k in KINDS]
    return (spark.createDataFrame([(c,) for c in DERIVED], "column_name string").join(F.broadcast(counts), "column_name", "left").select("column_name", *known)
            .select("column_name", (F.lit(rows) - F.col("differing") - F.col("only_upstream") - F.col("only_recomputed")).cast("bigint").alias("agreeing"), *KINDS))
