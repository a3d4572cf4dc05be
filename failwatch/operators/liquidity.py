"""Daily liquidity buffer for undelivered securities, sized and tested on history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from failwatch.functions.numeric import round_half_away
from failwatch.operators.enrich import trading_calendar
from failwatch.schema import FAIL_KEY

HISTORY_DAYS = 60
# The buffer is this rank among the needs of the days before, so that it covers 95% of them.
BUFFER_RANK = 4


def liquidity_buffer(clean: DataFrame, holidays: DataFrame, history_days: int = HISTORY_DAYS, buffer_rank: int = BUFFER_RANK) -> DataFrame:
    """Need, buffer and shortfall per trading day, for the portfolio and each counterparty.

    Of a fail's deliveries the latest counts. Fails dated on a closed day fall on the next trading day.
    The day after the last one gets its buffer too. Each series has one row per trading day, so windows are small.
    """
    valid = clean.where(F.col("ticker").isNotNull() & F.col("counterparty_id").isNotNull())
    span = valid.agg(F.min("settlement_date").alias("first"), F.max("settlement_date").alias("last")).first()
    first, last = span["first"] or dt.date(2000, 1, 1), span["last"] or dt.date(2000, 1, 1)
    ahead = dt.timedelta(14 + 2 * holidays.select("holiday_date").distinct().count())
    calendar = trading_calendar(clean.sparkSession, holidays, first, last + ahead)
    every_day = clean.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last + ahead))).alias("settlement_date"))
    onwards = Window.orderBy("settlement_date").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    falls_on = every_day.join(F.broadcast(calendar), F.col("settlement_date") == F.col("trading_date"), "left").select(
        "settlement_date", F.min("day_index").over(onwards).alias("day_index"))

    fails = valid.groupBy(*FAIL_KEY).agg(F.max(F.struct("received_at", F.coalesce("fail_value_usd", F.lit(0.0)).alias("value")))["value"].alias("value"))
    needs = fails.join(F.broadcast(falls_on), "settlement_date").groupBy("counterparty_id", "day_index").agg(F.sum("value").alias("need"))
    levels = needs.unionByName(needs.groupBy("day_index").agg(F.sum("need").alias("need")).withColumn("counterparty_id", F.lit(None).cast("string")))
    level = F.when(F.col("counterparty_id").isNull(), "portfolio").otherwise("counterparty").alias("level")
    needs = levels.select(level, "counterparty_id", "day_index", "need")

    ends = needs.where("level = 'portfolio'").agg(F.min("day_index").alias("begin"), F.max("day_index").alias("end")).first()
    begin, end = (ends["begin"], ends["end"]) if ends["end"] is not None else (0, -2)
    dates = calendar.where(F.col("day_index").between(begin, end + 1))
    # Zero on every day of the calendar, so days without fails count; the day to come has no need yet.
    zero = F.when(F.col("day_index") <= end, 0.0)
    grid = needs.select("level", "counterparty_id").distinct().withColumn("day_index", F.explode(F.sequence(F.lit(begin), F.lit(max(begin, end + 1)))))
    daily = needs.unionByName(grid.withColumn("need", zero)).groupBy("level", "counterparty_id", "day_index").agg(round_half_away(F.sum("need"), 2).alias("need_usd"))
    past = Window.partitionBy("level", "counterparty_id").orderBy("day_index").rowsBetween(-history_days, -1)
    sized = daily.withColumn("_past", F.collect_list("need_usd").over(past)).where(F.size("_past") == history_days)
    sized = sized.withColumn("buffer_usd", F.sort_array("_past", asc=False)[buffer_rank - 1])
    short = F.when(F.col("need_usd").isNotNull(), F.greatest(F.lit(0.0), round_half_away(F.col("need_usd") - F.col("buffer_usd"), 2)))
    return sized.join(F.broadcast(dates), "day_index").select("level", "counterparty_id", "trading_date", "need_usd", "buffer_usd", short.alias("shortfall_usd"))
