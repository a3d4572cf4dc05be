"""Unbroken runs of fail days: close-out dates, buy-in costs and how fast fails get delivered."""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from failwatch.functions.islands import run_lengths
from failwatch.functions.numeric import round_half_away
from failwatch.operators.enrich import trading_calendar
from failwatch.schema import SPAN_START, T1_CUTOVER

# Trading days after the trade by which a fail must be closed out: short sales, and long or market-maker sales.
SHORT_SALE_DAYS, LONG_SALE_DAYS = 4, 6
# Trading days from trade to settlement before and from the cutover on.
SETTLES_BEFORE, SETTLES_AFTER = 2, 1
# Valid records that one task sorts into fail days and runs, on average.
RECORDS_PER_TASK = 250_000


@dataclass
class FailDays:
    """One row per (ticker, counterparty, trading day) with valid records, and the trading days they lie on.

    ``rows`` has ``day_index`` and ``latest``: arrival time, shares and price of the delivery that counts,
    the latest (of equals the one with more shares, then the higher price). ``first`` and ``last`` bound the dates.
    ``calendar`` reaches at least ten trading days beyond them.
    """

    rows: DataFrame
    calendar: DataFrame
    first: dt.date
    last: dt.date


def fail_days(clean: DataFrame, holidays: DataFrame) -> FailDays:
    """Reduce valid records to fail days. Those on weekends and holidays, or without a security or counterparty, are left out."""
    closed = F.broadcast(holidays.select(F.col("holiday_date").alias("settlement_date")).distinct())
    rows = (clean.where(F.col("ticker").isNotNull() & F.col("counterparty_id").isNotNull() & F.dayofweek("settlement_date").between(2, 6))
            .join(closed, "settlement_date", "left_anti"))
    span = rows.agg(F.min("settlement_date").alias("first"), F.max("settlement_date").alias("last"), F.count(F.lit(1)).alias("records")).first()
    first, last = span["first"] or SPAN_START, span["last"] or SPAN_START
    ahead = dt.timedelta(14 + 2 * closed.count())  # enough for ten trading days, however the holidays fall
    calendar = F.broadcast(trading_calendar(clean.sparkSession, holidays, first, last + ahead))  # one row per day of the data
    # Dealt once by pair, which also serves the runs built from the fail days. More records mean more tasks, not larger ones.
    width = max(clean.sparkSession.sparkContext.defaultParallelism, math.ceil(span["records"] / RECORDS_PER_TASK))
    dealt = (rows.select("ticker", "counterparty_id", "settlement_date", "received_at", "quantity_failed", "price_usd")
             .repartition(width, "ticker", "counterparty_id"))
    daily = dealt.groupBy("ticker", "counterparty_id", "settlement_date").agg(F.max(F.struct("received_at", "quantity_failed", "price_usd")).alias("latest"))
    return FailDays(daily.join(calendar.withColumnRenamed("trading_date", "settlement_date"), "settlement_date"), calendar, first, last)


def _days_to(limit: int, cutover: dt.date):
    """Trading days from the first fail date to the day ``limit`` days after the trade."""
    return limit - F.when(F.col("first_fail_date") < F.lit(cutover), SETTLES_BEFORE).otherwise(SETTLES_AFTER)


def fail_runs(days: FailDays, cutover: dt.date = T1_CUTOVER) -> DataFrame:
    """One row per unbroken run of fail days of a counterparty in a security.

    A run is open if it reaches the latest trading day with any fail. Windows hold at most one pair's calendar.
    ``buy_in_shares`` are those still undelivered on the short-sale due date, NULL if the run ended before it.
    """
    placed = run_lengths(days.rows, ["ticker", "counterparty_id"], out="place")
    # Only two offsets from the first fail date can be due dates; which one applies depends on that date.
    shares_after = lambda settled: F.max(F.when(F.col("place") == SHORT_SALE_DAYS - settled + 1, F.col("latest.quantity_failed")))
    runs = placed.groupBy("ticker", "counterparty_id", (F.col("day_index") - F.col("place") + 1).alias("first_day")).agg(
        F.min("settlement_date").alias("first_fail_date"), F.max("settlement_date").alias("last_fail_date"), F.max("place").alias("fail_days"),
        F.max(F.struct("day_index", "latest.quantity_failed"))["quantity_failed"].alias("latest_shares"),
        F.min(F.struct("day_index", "latest.price_usd"))["price_usd"].alias("fail_price"),
        shares_after(SETTLES_BEFORE).alias("_before"), shares_after(SETTLES_AFTER).alias("_after"))
    shares = F.when(F.col("first_fail_date") < F.lit(cutover), F.col("_before")).otherwise(F.col("_after"))
    return runs.withColumns({"buy_in_shares": shares, "is_open": (F.col("last_fail_date") == F.lit(days.last)).cast("int")}).drop("_before", "_after")


def with_due_dates(runs: DataFrame, days: FailDays, cutover: dt.date = T1_CUTOVER) -> DataFrame:
    """Add ``short_sale_due`` and ``long_sale_due``."""
    for name, limit in (("short_sale_due", SHORT_SALE_DAYS), ("long_sale_due", LONG_SALE_DAYS)):
        due = days.calendar.select(F.col("trading_date").alias(name), F.col("day_index").alias("_due"))
        runs = runs.withColumn("_due", F.col("first_day") + _days_to(limit, cutover)).join(due, "_due").drop("_due")
    return runs


def close_out_deadlines(clean: DataFrame, holidays: DataFrame, cutover: dt.date = T1_CUTOVER) -> DataFrame:
    """Every run with its mandatory close-out dates, and whether it was still undelivered on them."""
    days = fail_days(clean, holidays)
    missed = lambda due: (F.col("last_fail_date") >= F.col(due)).cast("int")
    return with_due_dates(fail_runs(days, cutover), days, cutover).select(
        "ticker", "counterparty_id", "first_fail_date", "last_fail_date", "fail_days", "latest_shares", "short_sale_due", "long_sale_due",
        missed("short_sale_due").alias("short_sale_missed"), missed("long_sale_due").alias("long_sale_missed"), "is_open")


def prices_as_of(wanted: DataFrame, feed: DataFrame) -> DataFrame:
    """Latest feed price above 0 of each distinct (``ticker``, ``buy_in_date``) up to that date, and its date.

    Both sides hold one row per security and day, so a window holds one security's calendar.
    """
    prices = (feed.where(F.col("price_usd") > 0).groupBy("ticker", F.col("settlement_date").alias("buy_in_date"))
              .agg(F.max("price_usd").alias("price")).withColumn("known", F.struct("buy_in_date", "price")))
    asked = wanted.select("ticker", "buy_in_date").distinct()
    both = prices.select("ticker", "buy_in_date", "known", F.lit(False).alias("asked")).unionByName(asked.withColumns({"known": F.lit(None), "asked": F.lit(True)}))
    so_far = Window.partitionBy("ticker").orderBy("buy_in_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("last", F.max("known").over(so_far)).where("asked")
    return found.select("ticker", "buy_in_date", F.col("last.price").alias("market_price"), F.col("last.buy_in_date").alias("market_price_date"))


def close_out_costs(clean: DataFrame, holidays: DataFrame, feed: DataFrame, cutover: dt.date = T1_CUTOVER) -> DataFrame:
    """Cost of buying in every fail that was still undelivered on its short-sale due date.

    Shares are bought at the regulator feed's latest price up to that date and were sold at the price of
    the first fail day; the cost is negative if the price fell. Without a feed price it is NULL.
    """
    days = fail_days(clean, holidays)
    missed = with_due_dates(fail_runs(days, cutover).where(F.col("buy_in_shares").isNotNull()), days, cutover).withColumnRenamed("short_sale_due", "buy_in_date")
    priced = missed.join(prices_as_of(missed, feed), ["ticker", "buy_in_date"])
    cost = round_half_away(F.col("buy_in_shares") * (F.col("market_price") - F.col("fail_price")), 2)
    return priced.select("ticker", "counterparty_id", "first_fail_date", "buy_in_date", F.col("buy_in_shares").alias("shares"), "fail_price",
                         "market_price", "market_price_date", cost.alias("buy_in_cost_usd"))


def fail_resolution_curve(clean: DataFrame, holidays: DataFrame, counterparties: DataFrame, cutover: dt.date = T1_CUTOVER) -> DataFrame:
    """Share of fails still open after each trading day (Kaplan-Meier), by counterparty type and settlement regime.

    Runs that are open at the end count as at risk up to their last day but never as delivered. Those that
    start on the first day of the data are left out, since they may have begun earlier.
    """
    days = fail_days(clean, holidays)
    types = F.broadcast(counterparties.select("counterparty_id", "counterparty_type").dropDuplicates(["counterparty_id"]))
    runs = (fail_runs(days, cutover).where(F.col("first_fail_date") > F.lit(days.first)).join(types, "counterparty_id", "left")
            .withColumn("is_post_t1", (F.col("first_fail_date") >= F.lit(cutover)).cast("int")))
    group = ["counterparty_type", "is_post_t1"]
    ended = runs.groupBy(*group, F.col("fail_days").alias("fail_day")).agg(F.count(F.lit(1)).alias("runs"), F.count_if(F.col("is_open") == 0).alias("delivered"))
    # From here on there is one row per group and day at most. Days on which no run ended are filled in.
    gaps = ended.groupBy(*group).agg(F.max("fail_day").alias("longest")).select(*group, F.explode(F.sequence(F.lit(1), "longest")).alias("fail_day"))
    filled = (ended.unionByName(gaps.withColumns({"runs": F.lit(0), "delivered": F.lit(0)})).groupBy(*group, "fail_day")
              .agg(F.sum("runs").alias("runs"), F.sum("delivered").alias("delivered")))
    later = Window.partitionBy(*group).orderBy(F.desc("fail_day"))
    so_far = Window.partitionBy(*group).orderBy("fail_day")
    return (filled.withColumn("at_risk", F.sum("runs").over(later))
            .withColumn("still_open_pct", 100 * F.product(1 - F.col("delivered") / F.col("at_risk")).over(so_far))
            .select(*group, "fail_day", "at_risk", "delivered", "still_open_pct"))


def fail_chains(clean: DataFrame, holidays: DataFrame) -> DataFrame:
    """How often a counterparty's new fails in a security follow, by one trading day, another party's fail in it.

    ``expected_fails`` is what chance would give: for each new fail, the share of trading days on which the
    leader fails that security. A security's fail days meet only those of the day before.
    """
    days = fail_days(clean, holidays)
    keys = days.rows.select("ticker", "counterparty_id", "day_index")
    total = days.calendar.where(F.col("trading_date") <= F.lit(days.last)).count()
    before = F.lag("day_index").over(Window.partitionBy("ticker", "counterparty_id").orderBy("day_index"))
    new = (keys.withColumn("_before", before).where((F.col("day_index") > 0) & (F.col("_before").isNull() | (F.col("_before") < F.col("day_index") - 1)))
           .select("ticker", F.col("counterparty_id").alias("follower_id"), "day_index"))
    leaders = keys.select("ticker", F.col("counterparty_id").alias("leader_id"), (F.col("day_index") + 1).alias("day_index"))
    pair, others = ["leader_id", "follower_id"], F.col("leader_id") != F.col("follower_id")
    followed = (new.join(leaders, ["ticker", "day_index"]).where(others).groupBy(*pair, "ticker").agg(F.count(F.lit(1)).alias("n"))
                .groupBy(*pair).agg(F.sum("n").alias("followed_fails"), F.count(F.lit(1)).alias("tickers")))
    fresh = new.groupBy("ticker", "follower_id").agg(F.count(F.lit(1)).alias("fresh"))
    present = leaders.groupBy("ticker", "leader_id").agg(F.count(F.lit(1)).alias("present"))
    expected = fresh.join(present, "ticker").where(others).groupBy(*pair).agg((F.sum(F.col("fresh") * F.col("present")) / total).alias("expected_fails"))
    all_new = fresh.groupBy("follower_id").agg(F.sum("fresh").alias("new_fails"))
    return followed.join(expected, pair).join(all_new, "follower_id").select(
        *pair, "new_fails", "followed_fails", "tickers", "expected_fails", (F.col("followed_fails") / F.col("expected_fails")).alias("lift"))
