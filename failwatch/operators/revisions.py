"""How published daily figures moved afterwards, through late and restated deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failwatch.functions.numeric import pct, round_half_away
from failwatch.schema import FAIL_KEY

# A day's figures are first published at 00:00 UTC this many calendar days after it.
PUBLISHED_AFTER_DAYS = 2


def report_revisions(clean: DataFrame, published_after_days: int = PUBLISHED_AFTER_DAYS) -> DataFrame:
    """Per settlement date, its figures as first published against all that is known now.

    Of a fail's deliveries up to a time, the latest counts (then the larger shares and value). Both
    states come from one aggregation over the fails, without a join. Rows without a security or counterparty
    are left out. ``late_fails`` were unknown at first; ``restated_fails`` changed shares or value.
    """
    rows = clean.where(F.col("ticker").isNotNull() & F.col("counterparty_id").isNotNull())
    delivery = F.struct("received_at", "quantity_failed", "fail_value_usd")
    in_time = F.unix_seconds("received_at") < (F.unix_date("settlement_date") + published_after_days) * 86400
    fails = rows.groupBy(*FAIL_KEY).agg(F.max(F.when(in_time, delivery)).alias("first"), F.max(delivery).alias("final"))
    known = F.col("first").isNotNull()
    changed = ~(F.col("first.quantity_failed").eqNullSafe(F.col("final.quantity_failed"))
                & F.col("first.fail_value_usd").eqNullSafe(F.col("final.fail_value_usd")))
    total = lambda column, kind: F.coalesce(F.sum(column), F.lit(0)).cast(kind)
    days = fails.groupBy("settlement_date").agg(
        F.count_if(known).alias("first_fails"), F.count(F.lit(1)).alias("final_fails"),
        total("first.quantity_failed", "bigint").alias("first_shares"), total("final.quantity_failed", "bigint").alias("final_shares"),
        round_half_away(total("first.fail_value_usd", "double"), 2).alias("first_value_usd"),
        round_half_away(total("final.fail_value_usd", "double"), 2).alias("final_value_usd"),
        F.count_if(~known).alias("late_fails"), F.count_if(known & changed).alias("restated_fails"))
    change = pct(F.col("final_value_usd") - F.col("first_value_usd"), F.col("first_value_usd"))
    return days.withColumn("value_change_pct", round_half_away(change, 4))
