"""The trusted current fail table: reference keys, one row per fail, latest valid delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from failwatch.operators.clean import clean_rows
from failwatch.schema import FAIL_COLUMNS, FAIL_KEY
from failwatch.session import broadcast_if_small, scratch_path
from failwatch.sources.sinks import write_table

# The delivery that counts has the greatest of these, compared in this order; NULL is least.
LATEST_BY = ["received_at", "quantity_failed", "price_usd", "fail_value_usd", "settlement_lag_days"]


def folded(key: Column) -> Column:
    """A key without outer spaces, A-Z in lower case."""
    return F.translate(F.trim(key), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def match_keys(rows: DataFrame, reference: DataFrame, key: str) -> DataFrame:
    """Each distinct non-NULL ``key`` of ``rows`` that has a match, with the reference key ``matched``.

    An exactly equal reference key wins. Otherwise the match is the only one that is equal without
    case and outer spaces; with two or more such candidates there is none.
    """
    stored = rows.select(key).where(F.col(key).isNotNull()).distinct()
    known = reference.select(F.col(key).alias("matched")).where(F.col("matched").isNotNull()).distinct()
    exact = known.select(F.col("matched").alias("_exact"), F.col("matched").alias(key))
    only = known.groupBy(folded(F.col("matched")).alias("_folded")).agg(F.min("matched").alias("_near"), F.count(F.lit(1)).alias("_n")).where("_n = 1")
    found = stored.join(exact, key, "left").withColumn("_folded", folded(F.col(key))).join(only, "_folded", "left")
    return found.select(F.coalesce("_exact", "_near").alias("matched"), key).where(F.col("matched").isNotNull())


def with_matched_keys(raw: DataFrame, securities: DataFrame, counterparties: DataFrame) -> DataFrame:
    """The valid fail records with ``matched_ticker`` and ``matched_counterparty``, NULL where nothing matches."""
    rows = clean_rows(raw)
    for key, reference, out in (("ticker", securities, "matched_ticker"), ("counterparty_id", counterparties, "matched_counterparty")):
        pairs = write_table(match_keys(clean_rows(raw), reference, key).withColumnRenamed("matched", out), scratch_path(raw.sparkSession, "matched-keys"))
        rows = rows.join(broadcast_if_small(pairs), key, "left")
    return rows.select(*FAIL_COLUMNS, "matched_ticker", "matched_counterparty")


def current_fails(matched: DataFrame, securities: DataFrame, counterparties: DataFrame) -> DataFrame:
    """One row per fail from rows of :func:`with_matched_keys`: its latest delivery, the number of deliveries and reference attributes.

    Deliveries are reduced before the shuffle, so a fail that is delivered very often is no burden.
    """
    found = matched.where(F.col("matched_ticker").isNotNull() & F.col("matched_counterparty").isNotNull())
    fails = found.groupBy("settlement_date", F.col("matched_ticker").alias("ticker"), F.col("matched_counterparty").alias("counterparty_id")).agg(
        F.max(F.struct(*LATEST_BY)).alias("latest"), F.count(F.lit(1)).alias("deliveries"))
    sec = broadcast_if_small(securities.select("ticker", "sector", "market_cap_tier").dropDuplicates(["ticker"]))
    cp = broadcast_if_small(counterparties.select("counterparty_id", "counterparty_type", "counterparty_size").dropDuplicates(["counterparty_id"]))
    return fails.join(sec, "ticker").join(cp, "counterparty_id").select(
        *FAIL_KEY, "sector", "market_cap_tier", "counterparty_type", "counterparty_size", "latest.quantity_failed", "latest.price_usd",
        "latest.fail_value_usd", "latest.settlement_lag_days", "latest.received_at", "deliveries")


def unmatched_fails(matched: DataFrame) -> DataFrame:
    """The valid records that belong to no known security or counterparty, as delivered, with the keys at fault."""
    at_fault = F.concat_ws(",", F.when(F.col("matched_ticker").isNull(), "ticker"), F.when(F.col("matched_counterparty").isNull(), "counterparty_id"))
    return matched.withColumn("unmatched", at_fault).where("unmatched <> ''").drop("matched_ticker", "matched_counterparty")
