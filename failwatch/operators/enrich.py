"""Enrichment: trading calendar, regimes, dimension lookups, metrics and streaks.

These are the business rules that turn base fail facts (date, security,
counterparty, shares, price, volume, lag, reason) into the full fail record.
Lookups are joins against the caller's dimension tables; small sides are
broadcast only after their size is checked.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from failwatch.functions.islands import run_lengths
from failwatch.functions.numeric import round_half_away
from failwatch.schema import (BREACH_LAG, FUND_SECTORS, SPAN_END, SPAN_START, T1_CUTOVER,
                              THRESHOLD_DAYS, THRESHOLD_SHARES)
from failwatch.session import broadcast_if_small

# Regime intervals are few; the range join against distinct dates needs them broadcast.
REGIME_BROADCAST_ROWS = 100_000


def trading_calendar(spark: SparkSession, holidays: DataFrame,
                     start: dt.date = SPAN_START, end: dt.date = SPAN_END) -> DataFrame:
    """Monday-to-Friday dates from ``start`` to ``end`` inclusive, less holidays.

    ``day_index`` numbers trading days from 0 without gaps. The calendar has
    one row per day of the span, so its global numbering window is small.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("trading_date"))
    days = days.where(F.dayofweek("trading_date").between(2, 6))
    closed = holidays.select(F.col("holiday_date").alias("trading_date")).distinct()
    days = days.join(F.broadcast(closed), "trading_date", "left_anti")
    return days.select(
        "trading_date",
        (F.row_number().over(Window.orderBy("trading_date")) - 1).cast("int").alias("day_index"))


def post_t1_flag(date_col: str = "settlement_date", cutover: dt.date = T1_CUTOVER):
    return F.when(F.col(date_col) >= F.lit(cutover), 1).otherwise(0).cast("int")


def assign_regime(dates: DataFrame, regimes: DataFrame, cutover: dt.date = T1_CUTOVER) -> DataFrame:
    """Regime label, multiplier and cutover flag for each distinct settlement date.

    A regime holds dates with ``start <= date < end``; a NULL end is open.
    The range join runs between the distinct dates and the regimes, both small;
    the result is an equi-join table keyed by date.
    """
    d = dates.select("settlement_date").distinct()
    r = broadcast_if_small(regimes.select("regime_label", "regime_start", "regime_end", "regime_base_mult"),
                           REGIME_BROADCAST_ROWS)
    cond = ((r["regime_start"].isNull() | (r["regime_start"] <= d["settlement_date"]))
            & (r["regime_end"].isNull() | (d["settlement_date"] < r["regime_end"])))
    out = d.join(r, cond, "left")
    return out.select("settlement_date", "regime_label", "regime_base_mult",
                      post_t1_flag("settlement_date", cutover).alias("is_post_t1"))


def asset_class(sector):
    return (F.when(sector.isNull(), F.lit(None).cast("string"))
            .when(sector.isin(*FUND_SECTORS), sector)
            .otherwise(F.concat(sector, F.lit(" Equity"))))


def lookup_dimensions(df: DataFrame, securities: DataFrame, counterparties: DataFrame) -> DataFrame:
    """Attach sector, cap tier, asset class, counterparty type and size.

    Keys match exactly as stored; NULL or unmatched keys get NULL attributes.
    Existing attribute columns of ``df`` are replaced.
    """
    sec = broadcast_if_small(securities.select("ticker", "sector", "market_cap_tier").dropDuplicates(["ticker"]))
    cp = broadcast_if_small(counterparties.select("counterparty_id", "counterparty_type",
                                                  "counterparty_size").dropDuplicates(["counterparty_id"]))
    base = df.drop("sector", "market_cap_tier", "asset_class", "counterparty_type", "counterparty_size")
    out = base.join(sec, "ticker", "left").join(cp, "counterparty_id", "left")
    return out.withColumn("asset_class", asset_class(F.col("sector")))


def enrich_dimensions(fails: DataFrame, securities: DataFrame, counterparties: DataFrame) -> DataFrame:
    """Attributes of every distinct (ticker, counterparty_id) pair in the fails."""
    pairs = fails.select("ticker", "counterparty_id").distinct()
    out = lookup_dimensions(pairs, securities, counterparties)
    return out.select("ticker", "counterparty_id", "sector", "market_cap_tier", "asset_class",
                      "counterparty_type", "counterparty_size")


def fail_metric_columns() -> dict:
    """Value (2 dp), rate (4 dp, volume floored at 1) and breach flag expressions."""
    q, p = F.col("quantity_failed"), F.col("price_usd")
    vol, lag = F.col("daily_volume_shares"), F.col("settlement_lag_days")
    volume = F.when(vol.isNotNull(), F.greatest(vol, F.lit(1)))
    return {
        "fail_value_usd": round_half_away(q.cast("double") * p, 2),
        "fail_rate_pct": round_half_away(F.lit(100.0) * q.cast("double") / volume.cast("double"), 4),
        "slo_breach": F.when(lag.isNull(), F.lit(None)).when(lag >= BREACH_LAG, 1).otherwise(0).cast("int"),
    }


def derive_fail_metrics(fails: DataFrame) -> DataFrame:
    """Recomputed value, rate and breach flag per fail row, repeats kept."""
    return fails.select("settlement_date", "ticker", "counterparty_id", "received_at",
                        *[e.alias(n) for n, e in fail_metric_columns().items()])


def fail_keys_on_calendar(fails: DataFrame, calendar: DataFrame) -> DataFrame:
    """Distinct (date, ticker, counterparty) fail keys on trading days, with day_index."""
    keys = (fails.where(F.col("ticker").isNotNull() & F.col("counterparty_id").isNotNull())
            .select("settlement_date", "ticker", "counterparty_id").distinct())
    cal = F.broadcast(calendar.select(F.col("trading_date").alias("settlement_date"), "day_index"))
    return keys.join(cal, "settlement_date", "inner")


def fail_streaks(fails: DataFrame, calendar: DataFrame, reset: str = "ticker") -> DataFrame:
    """Running fail-day count per (ticker, counterparty) at each fail key.

    ``reset="pair"``: consecutive trading days on which the counterparty
    failed the security. ``reset="ticker"``: the counterparty's fail days since
    the last trading day on which nobody failed the security.

    Both windows are partitioned finely: by (ticker, counterparty) or by
    (ticker, counterparty, ticker island), so a security that dominates the
    fact is still spread over many tasks.
    """
    keys = fail_keys_on_calendar(fails, calendar)
    if reset == "pair":
        out = run_lengths(keys, ["ticker", "counterparty_id"], out="streak")
    elif reset == "ticker":
        ticker_days = keys.select("ticker", "day_index").distinct()
        by_ticker = Window.partitionBy("ticker").orderBy("day_index")
        islands = ticker_days.withColumn("_island", F.col("day_index") - F.row_number().over(by_ticker))
        # (ticker, day) rows are bounded by securities x calendar days; adaptive
        # execution broadcasts them from their measured size when small.
        keyed = keys.join(islands, ["ticker", "day_index"])
        by_run = Window.partitionBy("ticker", "counterparty_id", "_island").orderBy("day_index")
        out = keyed.withColumn("streak", F.row_number().over(by_run).cast("int"))
    else:
        raise ValueError("reset must be 'ticker' or 'pair'")
    return out.select("settlement_date", "ticker", "counterparty_id", "streak")


def threshold_flag(streak, shares, days: int = THRESHOLD_DAYS, min_shares: int = THRESHOLD_SHARES):
    return F.when((streak >= days) & (shares >= min_shares), 1).otherwise(0).cast("int")


def flag_threshold(fails: DataFrame, days: int = THRESHOLD_DAYS, shares: int = THRESHOLD_SHARES) -> DataFrame:
    """Flag rows whose stored streak and shares meet the persistent-fail threshold."""
    return fails.select(
        "settlement_date", "ticker", "counterparty_id", "received_at", "days_failed_consecutive",
        "quantity_failed",
        threshold_flag(F.col("days_failed_consecutive"), F.col("quantity_failed"), days, shares)
        .alias("reg_sho_threshold"))


def enrich_fail_records(fails: DataFrame, securities: DataFrame, counterparties: DataFrame,
                        calendar: DataFrame, regimes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Recompute every derived column of the fail records from their base fields.

    Kept: date, ticker, counterparty, shares, price, volume, lag, reason and
    arrival time. Replaced: attributes, value, rate, breach, regime, cutover
    flag, streak (ticker reset) and threshold flag. Columns in ``keep`` stay with their row and come last.
    """
    base = fails.select("settlement_date", "ticker", "counterparty_id", "quantity_failed", "price_usd",
                        "daily_volume_shares", "settlement_lag_days", "fail_reason", "received_at", *keep)
    out = lookup_dimensions(base, securities, counterparties)
    out = out.withColumns(fail_metric_columns())
    regime = assign_regime(base, regimes).select("settlement_date", "regime_base_mult", "is_post_t1")
    # One row per distinct date, so the calendar bounds its size.
    out = out.join(F.broadcast(regime), "settlement_date", "left")
    streaks = fail_streaks(base, calendar, reset="ticker")
    out = out.join(streaks, ["settlement_date", "ticker", "counterparty_id"], "left")
    out = out.withColumns({
        "days_failed_consecutive": F.col("streak"),
        "threshold_flag": threshold_flag(F.col("streak"), F.col("quantity_failed")),
    })
    return out.select(
        "settlement_date", "ticker", "sector", "market_cap_tier", "asset_class", "counterparty_id",
        "counterparty_type", "counterparty_size", "quantity_failed", "price_usd", "fail_value_usd",
        "daily_volume_shares", "fail_rate_pct", "days_failed_consecutive", "settlement_lag_days",
        "slo_breach", "threshold_flag", "fail_reason", "regime_base_mult", "is_post_t1", "received_at", *keep)
