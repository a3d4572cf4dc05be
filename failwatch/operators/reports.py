"""Stored reports over the clean fail fact.

Each report aggregates first (partial aggregation on the map side, one shuffle
on the group keys) and only then applies its windows, which therefore run over
a small table of groups rather than over fact rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from failwatch.functions.frames import join_null_safe
from failwatch.functions.numeric import pct, round_half_away as rnd, safe_div
from failwatch.functions.ordering import rank_desc
from failwatch.functions.stats import exact_median
from failwatch.schema import BUSINESS_COLUMNS, THRESHOLD_DAYS, THRESHOLD_SHARES
from failwatch.session import broadcast_if_small
from failwatch.sources.feed import require_columns

# Fail value (USD) from which a fail counts as critical, and as high.
CRITICAL_VALUE = 10000000
HIGH_VALUE = 1000000

# Watch-list actions: escalate from a 10-day streak, monitor from the threshold streak.
ESCALATE_DAYS = 10
ACTIONS = ("Watch -- Escalate", "Monitor -- Reg SHO", "Routine")

# Labels of rolled-up (or NULL) columns in the root-cause rollup.
ROLLUP_LABELS = {"fail_reason": "ALL REASONS", "sector": "ALL SECTORS", "counterparty_type": "ALL COUNTERPARTIES"}

# Breach-rate tiers of the attribution report, in percent.
RISK_TIERS = ((20, "High Risk"), (10, "Medium Risk"))
LOW_RISK = "Low Risk"

CP_KEYS = ["counterparty_id", "counterparty_type", "counterparty_size"]


def _rows() -> Column:
    return F.count(F.lit(1))


def _breach_pct() -> Column:
    return pct(F.sum("slo_breach"), _rows())


def _asc(c: str) -> Column:
    return F.col(c).asc_nulls_last()


def _desc(c: str) -> Column:
    return F.col(c).desc_nulls_last()


def on_fail_records(report: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Refuse other tables, such as the regulator's feed, with one error that names every missing column."""
    @wraps(report)
    def checked(clean: DataFrame, *args, **kwargs) -> DataFrame:
        require_columns(clean, BUSINESS_COLUMNS, report.__name__)
        return report(clean, *args, **kwargs)
    return checked


# ---------------------------------------------------------------- daily health

@on_fail_records
def daily_portfolio_health(clean: DataFrame, reset_yearly: bool = False, zscore_on: str = "daily") -> DataFrame:
    """One row per (date, cutover flag, regime multiplier) with trend windows.

    The median is exact, computed from a per-day frequency table of rates.
    The trend windows order all days globally; they run over one row per day.
    By default the running value never resets and the z-score compares each
    day's mean rate with all days; ``reset_yearly`` restarts the running value
    each calendar year, and ``zscore_on="rolling"`` scores the 7-row mean.
    """
    keys = ["settlement_date", "is_post_t1", "regime_base_mult"]
    v = F.col("fail_value_usd")
    daily = clean.groupBy(*keys).agg(
        _rows().alias("total_fail_records"),
        F.countDistinct("ticker").alias("tickers_with_fails"),
        F.countDistinct("counterparty_id").alias("counterparties_with_fails"),
        F.sum("quantity_failed").cast("bigint").alias("total_shares_failed"),
        F.sum(v).alias("total_fail_value"),
        F.avg("fail_rate_pct").alias("avg_fail_rate_pct"),
        F.sum("slo_breach").cast("bigint").alias("slo_breaches"),
        F.sum("threshold_flag").cast("bigint").alias("threshold_securities"),
        rnd(pct(F.count_if(F.col("settlement_lag_days") <= 3), _rows()), 2).alias("slo_compliance_pct"),
        F.count_if(v >= CRITICAL_VALUE).alias("critical_fails"),
        F.count_if((v >= HIGH_VALUE) & (v < CRITICAL_VALUE)).alias("high_fails"),
    )
    median = exact_median(clean, keys, "fail_rate_pct", "median_fail_rate_pct")
    daily = join_null_safe(daily, median, keys)

    order = Window.orderBy(_asc("settlement_date"), _asc("regime_base_mult"), _asc("is_post_t1"))
    last7 = order.rowsBetween(-6, Window.currentRow)
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    avg_rate = F.col("avg_fail_rate_pct")
    if reset_yearly:
        running = (Window.partitionBy(F.year("settlement_date"))
                   .orderBy(_asc("settlement_date"), _asc("regime_base_mult"), _asc("is_post_t1"))
                   .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = daily.withColumns({
        "rolling_7d_avg_fail_rate": rnd(F.avg(avg_rate).over(last7), 4),
        "rolling_7d_slo_pct": rnd(F.avg("slo_compliance_pct").over(last7), 2),
        "fail_rate_dod_change": rnd(avg_rate - F.lag(avg_rate).over(order), 4),
        "ytd_fail_value": F.sum("total_fail_value").over(running),
        "_rolling_raw": F.avg(avg_rate).over(last7),
    })
    if zscore_on == "rolling":
        scored = F.col("_rolling_raw")
    elif zscore_on == "daily":
        scored = avg_rate
    else:
        raise ValueError("zscore_on must be 'daily' or 'rolling'")
    sd = F.stddev_samp(scored).over(everything)
    out = out.withColumn("fail_rate_zscore",
                         rnd(safe_div(scored - F.avg(scored).over(everything), F.when(sd != 0, sd)), 3))
    return out.select(
        "settlement_date", "is_post_t1", "regime_base_mult", "total_fail_records", "tickers_with_fails",
        "counterparties_with_fails", "total_shares_failed", "total_fail_value", "avg_fail_rate_pct",
        "median_fail_rate_pct", "slo_breaches", "threshold_securities", "slo_compliance_pct",
        "critical_fails", "high_fails", "rolling_7d_avg_fail_rate", "rolling_7d_slo_pct",
        "fail_rate_dod_change", "ytd_fail_value", "fail_rate_zscore")


# ---------------------------------------------------------- counterparty risk

def counterparty_risk(clean: DataFrame, by: list[str] | None = None,
                      weights: tuple[float, float, float] = (0.4, 0.4, 0.2)) -> DataFrame:
    """Counterparty risk figures, ranks and composite score, per period in ``by``.

    Ranks and percent ranks are taken over the rounded figures within each
    period (the whole table when ``by`` is empty); the quartile buckets by
    value, with counterparty keys as the tie-breaker.
    """
    by = list(by or [])
    require_columns(clean, [*by, *CP_KEYS, "ticker", "settlement_date", "quantity_failed", "fail_value_usd", "fail_rate_pct",
                            "settlement_lag_days"], "counterparty_risk_ranking")
    v = F.col("fail_value_usd")
    g = clean.groupBy(*by, *CP_KEYS).agg(
        _rows().alias("total_fail_events"),
        F.countDistinct("ticker").alias("tickers_affected"),
        F.countDistinct("settlement_date").alias("active_fail_days"),
        F.sum("quantity_failed").cast("bigint").alias("total_shares_failed"),
        rnd(F.sum(v) / F.lit(1e6), 2).alias("fail_value_millions"),
        rnd(F.avg("fail_rate_pct"), 4).alias("avg_fail_rate_pct"),
        rnd(F.avg("settlement_lag_days"), 2).alias("avg_settlement_lag"),
        F.sum("slo_breach").cast("bigint").alias("slo_breaches"),
        rnd(_breach_pct(), 2).alias("slo_breach_rate_pct"),
        F.max("days_failed_consecutive").cast("int").alias("max_consecutive_fails"),
        F.count_if(v >= CRITICAL_VALUE).alias("critical_fail_events"),
    )
    part = Window.partitionBy(*by) if by else Window.partitionBy()
    tie = [_asc(c) for c in CP_KEYS]
    pr = {c: F.percent_rank().over(part.orderBy(_asc(c)))
          for c in ("fail_value_millions", "slo_breach_rate_pct", "avg_fail_rate_pct")}
    wv, wb, wr = weights
    return g.withColumns({
        "rank_by_value": F.rank().over(part.orderBy(_desc("fail_value_millions"))),
        "rank_by_slo_breach": F.rank().over(part.orderBy(_desc("slo_breach_rate_pct"))),
        "rank_by_fail_rate": F.rank().over(part.orderBy(_desc("avg_fail_rate_pct"))),
        "risk_quartile": F.ntile(4).over(part.orderBy(_desc("fail_value_millions"), *tie)),
        "risk_percentile": rnd(F.lit(100.0) * pr["fail_value_millions"], 1),
        "composite_risk_score": rnd(F.lit(wv) * pr["fail_value_millions"]
                                    + F.lit(wb) * pr["slo_breach_rate_pct"]
                                    + F.lit(wr) * pr["avg_fail_rate_pct"], 4),
    })


def counterparty_risk_ranking(clean: DataFrame, weights=(0.4, 0.4, 0.2)) -> DataFrame:
    return counterparty_risk(clean, [], weights).select(
        *CP_KEYS, "total_fail_events", "tickers_affected", "active_fail_days", "total_shares_failed",
        "fail_value_millions", "avg_fail_rate_pct", "avg_settlement_lag", "slo_breaches",
        "slo_breach_rate_pct", "max_consecutive_fails", "critical_fail_events", "rank_by_value",
        "rank_by_slo_breach", "rank_by_fail_rate", "risk_quartile", "risk_percentile",
        "composite_risk_score")


def counterparty_monthly_scorecard(clean: DataFrame, weights=(0.4, 0.4, 0.2)) -> DataFrame:
    """The risk ranking computed separately within each settlement month."""
    return counterparty_risk(clean, ["month_start"], weights).select(
        "month_start", *CP_KEYS, "total_fail_events", "fail_value_millions", "slo_breach_rate_pct",
        "avg_fail_rate_pct", "rank_by_value", "risk_quartile", "composite_risk_score")


def counterparty_risk_by_regime(clean: DataFrame, weights=(0.4, 0.4, 0.2)) -> DataFrame:
    """The risk ranking computed separately before and after the cutover."""
    return counterparty_risk(clean, ["is_post_t1"], weights).select(
        "is_post_t1", *CP_KEYS, "total_fail_events", "fail_value_millions", "slo_breach_rate_pct",
        "avg_fail_rate_pct", "rank_by_value", "composite_risk_score")


# ------------------------------------------------------------------- sectors

@on_fail_records
def sector_fail_analysis(clean: DataFrame) -> DataFrame:
    """Value concentration by sector and asset class within each regime."""
    g = clean.groupBy("sector", "asset_class", "is_post_t1").agg(
        F.countDistinct("ticker").alias("tickers"),
        _rows().alias("fail_records"),
        F.sum("fail_value_usd").alias("_value"),
        rnd(F.avg("fail_rate_pct"), 4).alias("avg_fail_rate"),
        rnd(_breach_pct(), 2).alias("slo_breach_pct"),
    )
    regime = Window.partitionBy("is_post_t1")
    return g.select(
        "sector", "asset_class", "is_post_t1", "tickers", "fail_records",
        rnd(F.col("_value") / F.lit(1e6), 2).alias("fail_value_M"), "avg_fail_rate", "slo_breach_pct",
        rnd(pct(F.col("_value"), F.sum("_value").over(regime)), 2).alias("pct_of_total_fails"),
        F.rank().over(regime.orderBy(_desc("_value"))).alias("sector_rank"),
    )


def _sector_trend(clean: DataFrame, period: str, with_days: bool) -> DataFrame:
    aggs = [_rows().alias("fail_records"),
            F.sum("quantity_failed").cast("bigint").alias("total_shares_failed"),
            F.sum("fail_value_usd").alias("fail_value"),
            F.avg("fail_rate_pct").alias("avg_fail_rate_pct")]
    if with_days:
        aggs.insert(0, F.countDistinct("settlement_date").alias("trading_days"))
    return clean.groupBy(period, "sector", "asset_class").agg(*aggs)


def sector_fail_trend_daily(clean: DataFrame) -> DataFrame:
    return _sector_trend(clean, "settlement_date", False)


def sector_fail_trend(clean: DataFrame, grain: str = "day") -> DataFrame:
    """Fail counts, value and mean rate per sector and asset class, by day or by week."""
    if grain == "day":
        return sector_fail_trend_daily(clean)
    if grain == "week":
        return sector_fail_trend_weekly(clean)
    raise ValueError("grain must be 'day' or 'week'")


def sector_fail_trend_weekly(clean: DataFrame) -> DataFrame:
    """Weekly trend; weeks start on Monday (``week_start`` of the clean fact)."""
    df = clean if "week_start" in clean.columns else clean.withColumn(
        "week_start", F.trunc("settlement_date", "week"))
    return _sector_trend(df, "week_start", True)


# ----------------------------------------------------------- watch list

@on_fail_records
def threshold_watch_list(clean: DataFrame, days: int = THRESHOLD_DAYS,
                         shares: int = THRESHOLD_SHARES, by: list[str] | None = None) -> DataFrame:
    """Securities with a fail streak of ``days`` or more, and the action each needs.

    ``by`` adds grouping columns in front, e.g. ``["month_start"]`` for a
    watch list per settlement month.
    """
    streak = F.col("days_failed_consecutive")
    g = clean.groupBy(*(by or []), "ticker", "sector").agg(
        F.countDistinct("counterparty_id").alias("counterparties_failing"),
        F.max(streak).cast("int").alias("max_consecutive_days"),
        F.count_if((streak >= days) & (F.col("quantity_failed") >= shares)).alias("threshold_events"),
        rnd(F.avg("fail_rate_pct"), 4).alias("avg_fail_rate"),
        rnd(F.sum("fail_value_usd") / F.lit(1e6), 2).alias("total_fail_value_M"),
        F.min("settlement_date").alias("first_fail_date"),
        F.max("settlement_date").alias("last_fail_date"),
    )
    m = F.col("max_consecutive_days")
    g = g.where((F.col("threshold_events") > 0) | (m >= days))
    return g.withColumn("action_required", F.when(m >= ESCALATE_DAYS, ACTIONS[0])
                        .when(m >= days, ACTIONS[1]).otherwise(ACTIONS[2]))


# -------------------------------------------------------- regime comparison

# Display names of the two settlement regimes. Records without the flag count as older ones.
REGIME_LABELS = {0: "T+2 Regime (pre May 28 2024)", 1: "T+1 Regime (post May 28 2024)"}


@on_fail_records
def regime_comparison(clean: DataFrame) -> DataFrame:
    """Before against after the move to next-day settlement.

    Records without ``is_post_t1`` form a row of their own, labelled as the older regime.
    """
    g = clean.groupBy("is_post_t1").agg(
        F.countDistinct("settlement_date").alias("trading_days"),
        _rows().alias("total_fail_records"),
        rnd(F.avg("fail_rate_pct"), 4).alias("avg_fail_rate_pct"),
        rnd(F.avg("settlement_lag_days"), 3).alias("avg_settlement_lag"),
        rnd(_breach_pct(), 2).alias("slo_breach_rate_pct"),
        rnd(F.sum("fail_value_usd") / F.lit(1e9), 2).alias("total_fail_value_B"),
    )
    med = exact_median(clean, ["is_post_t1"], "fail_rate_pct", "_median")
    g = join_null_safe(g, med, ["is_post_t1"])
    label = F.when(F.col("is_post_t1") == 1, REGIME_LABELS[1]).otherwise(REGIME_LABELS[0])
    return g.select(label.alias("regime"), "trading_days", "total_fail_records", "avg_fail_rate_pct",
                    rnd(F.col("_median"), 4).alias("median_fail_rate_pct"), "avg_settlement_lag",
                    "slo_breach_rate_pct", "total_fail_value_B")


# ------------------------------------------------------------- root causes

@on_fail_records
def fail_reason_analysis(clean: DataFrame) -> DataFrame:
    """Root causes per counterparty type, with rank and value share in the type.

    Free-text notes are reasons of their own, so the number of reasons per
    type grows with the data: the share uses a per-type total joined back,
    and the rank comes from range-partitioned running counts.
    """
    g = clean.groupBy("fail_reason", "counterparty_type").agg(
        _rows().alias("occurrences"),
        F.sum("fail_value_usd").alias("_value"),
        rnd(F.avg("fail_rate_pct"), 4).alias("avg_fail_rate"),
        rnd(F.avg("settlement_lag_days"), 2).alias("avg_lag_days"),
        rnd(_breach_pct(), 2).alias("slo_breach_pct"),
        F.countDistinct("ticker").alias("tickers_affected"),
        F.countDistinct("counterparty_id").alias("counterparties_involved"),
    )
    g = rank_desc(g, ["counterparty_type"], "_value", "rank_within_cp_type")
    totals = g.groupBy("counterparty_type").agg(F.sum("_value").alias("_type_value"))
    g = join_null_safe(g, totals, ["counterparty_type"])
    return g.select(
        "fail_reason", "counterparty_type", "occurrences",
        rnd(F.col("_value") / F.lit(1e6), 2).alias("fail_value_M"), "avg_fail_rate", "avg_lag_days",
        "slo_breach_pct", "tickers_affected", "counterparties_involved", "rank_within_cp_type",
        rnd(pct(F.col("_value"), F.col("_type_value")), 2).alias("pct_of_cp_type_fails"),
    )


@on_fail_records
def fail_reason_rollup(clean: DataFrame) -> DataFrame:
    """Subtotals reason > sector > counterparty type, and a grand total.

    The fact is first reduced to its finest level; the three subtotal levels
    are grouping sets over that small table, and the grand total is a global
    aggregate, so it exists even for empty input.
    """
    dims = ["fail_reason", "sector", "counterparty_type"]
    fine = clean.groupBy(*dims).agg(
        _rows().alias("_rows"), F.sum("fail_value_usd").alias("_value"),
        F.sum("slo_breach").alias("_b"), F.count("slo_breach").alias("_bn"))
    sums = [F.sum("_rows").alias("_rows"), F.sum("_value").alias("_value"),
            F.sum("_b").alias("_b"), F.sum("_bn").alias("_bn")]
    sets = fine.groupingSets([dims, dims[:2], dims[:1]], *dims).agg(
        *sums, F.grouping_id().cast("int").alias("grouping_level"))
    total = fine.agg(*sums).select(
        *[F.lit(None).cast("string").alias(d) for d in dims], "_rows", "_value", "_b", "_bn",
        F.lit(7).alias("grouping_level"))
    both = sets.unionByName(total)
    return both.select(
        *[F.coalesce(d, F.lit(ROLLUP_LABELS[d])).alias(d) for d in dims],
        F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("records"),
        rnd(F.col("_value") / F.lit(1e6), 2).alias("fail_value_M"),
        rnd(pct(F.col("_b"), F.col("_bn")), 2).alias("slo_breach_pct"),
        "grouping_level",
    )


@on_fail_records
def fail_reason_monthly_trend(clean: DataFrame) -> DataFrame:
    """Monthly value per reason with change, running total and rank in the month."""
    df = clean if "month_start" in clean.columns else clean.withColumn(
        "month_start", F.trunc("settlement_date", "month"))
    g = df.groupBy("month_start", "fail_reason").agg(
        _rows().alias("occurrences"),
        rnd(F.sum("fail_value_usd") / F.lit(1e6), 2).alias("fail_value_M"),
        rnd(F.avg("settlement_lag_days"), 2).alias("avg_lag"),
    )
    # Per reason the windows see one row per month; the rank within a month
    # ranges over all reasons (free-text notes included), so it is computed
    # from range-partitioned running counts instead of a per-month window.
    reason = Window.partitionBy("fail_reason").orderBy(_asc("month_start"))
    m = F.col("fail_value_M")
    g = g.withColumns({
        "mom_change_M": rnd(m - F.lag(m).over(reason), 2),
        "cumulative_fail_value_M": F.sum(m).over(
            reason.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    })
    g = rank_desc(g, ["month_start"], "fail_value_M", "monthly_rank")
    return g.select("month_start", "fail_reason", "occurrences", "fail_value_M", "avg_lag", "mom_change_M",
                    "cumulative_fail_value_M", "monthly_rank")


@on_fail_records
def slo_breach_attribution(clean: DataFrame, min_rows: int = 10, k: int = 25) -> DataFrame:
    """Top ``k`` (type, reason, sector) segments by breach rate, with a risk tier."""
    seg = ["counterparty_type", "fail_reason", "sector"]
    g = clean.groupBy(*seg).agg(
        _rows().alias("total_records"),
        F.sum("slo_breach").cast("bigint").alias("slo_breaches"),
        F.sum(F.when(F.col("slo_breach") == 1, F.col("fail_value_usd")).otherwise(F.lit(0.0))).alias("_bv"),
    ).where(F.col("total_records") >= min_rows)
    rate = pct(F.col("slo_breaches"), F.col("total_records"))
    g = rank_desc(g.withColumn("_rate", rate), [], "_rate", "breach_rate_rank")
    ranked = g.select(
        *seg, "total_records", "slo_breaches",
        rnd(F.col("_rate"), 2).alias("breach_rate_pct"),
        rnd(F.col("_bv") / F.lit(1e6), 2).alias("breach_value_M"),
        F.when(F.col("_rate") >= RISK_TIERS[0][0], RISK_TIERS[0][1])
        .when(F.col("_rate") >= RISK_TIERS[1][0], RISK_TIERS[1][1]).otherwise(LOW_RISK).alias("risk_tier"),
        "breach_rate_rank",
    )
    return ranked.orderBy(_desc("breach_rate_pct"), *[_asc(c) for c in seg]).limit(k)


@on_fail_records
def counterparty_efficiency(clean: DataFrame, weights: tuple[float, float, float] = (0.35, 0.35, 0.30)) -> DataFrame:
    """Efficiency score from inverted percent ranks of lag, rate and breach rate."""
    g = clean.groupBy("counterparty_id", "counterparty_type").agg(
        rnd(F.avg("settlement_lag_days"), 3).alias("avg_lag"),
        rnd(F.avg("fail_rate_pct"), 4).alias("avg_fail_rate"),
        rnd(F.lit(100.0) * F.avg("slo_breach"), 2).alias("slo_breach_pct"),
    )
    allg = Window.partitionBy()
    wl, wr, wb = weights
    score = (F.lit(wl) * (1 - F.percent_rank().over(allg.orderBy(_asc("avg_lag"))))
             + F.lit(wr) * (1 - F.percent_rank().over(allg.orderBy(_asc("avg_fail_rate"))))
             + F.lit(wb) * (1 - F.percent_rank().over(allg.orderBy(_asc("slo_breach_pct")))))
    g = g.withColumn("efficiency_score", rnd(score, 4))
    return g.withColumn("efficiency_rank", F.rank().over(allg.orderBy(_desc("efficiency_score"))))


# ------------------------------------------------------- streak summary

def counterparty_streak_summary(streaks: DataFrame, days: int = THRESHOLD_DAYS) -> DataFrame:
    """Per counterparty: securities failed, longest run, persistent and still-open runs.

    ``streaks`` holds one row per fail key with its consecutive-day run
    (``fail_streaks(..., reset="pair")``). A run is open when it includes the
    latest fail day in the data.
    """
    last = streaks.agg(F.max("settlement_date").alias("_last"))
    s = streaks.withColumn("_one", F.lit(1)).join(F.broadcast(last.withColumn("_one", F.lit(1))), "_one")
    is_last = F.col("settlement_date") == F.col("_last")
    return s.groupBy("counterparty_id").agg(
        F.countDistinct("ticker").alias("securities_failed"),
        F.max("streak").cast("int").alias("longest_streak"),
        F.countDistinct(F.when(F.col("streak") >= days, F.col("ticker"))).alias("securities_persistent"),
        F.count_if(is_last).alias("open_streaks"),
        F.max(F.when(is_last, F.col("streak"))).cast("int").alias("longest_open_streak"),
    )


def breach_rate_by_counterparty_type_trend(clean: DataFrame) -> DataFrame:
    """Monthly SLO breach rate per counterparty type, with the month's post-cutover share."""
    df = clean if "month_start" in clean.columns else clean.withColumn(
        "month_start", F.trunc("settlement_date", "month"))
    g = df.groupBy("month_start", "counterparty_type").agg(
        _rows().alias("records"),
        F.sum("slo_breach").cast("bigint").alias("slo_breaches"),
        F.count_if(F.col("is_post_t1") == 1).alias("_post"))
    return g.select("month_start", "counterparty_type", "records", "slo_breaches",
                    pct(F.col("slo_breaches"), F.col("records")).alias("breach_pct"),
                    pct(F.col("_post"), F.col("records")).alias("post_t1_share_pct"))


def counterparty_breach_drivers(clean: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` fail reasons and ``k`` securities with most SLO breaches per counterparty.

    Each driver carries its breaches, its share of the counterparty's breaches
    and its rank (ties share a rank, so a tie at the cut can return more than
    ``k``). Drivers without breaches are left out. Ranks come from
    range-partitioned running counts, since a counterparty's securities grow
    with the data.
    """
    breached = clean.where(F.col("slo_breach") == 1)
    parts = []
    for driver_type, col in (("fail_reason", "fail_reason"), ("ticker", "ticker")):
        parts.append(breached.groupBy("counterparty_id", F.col(col).alias("driver")).agg(
            _rows().alias("breaches")).withColumn("driver_type", F.lit(driver_type)))
    drivers = parts[0].unionByName(parts[1])
    totals = breached.groupBy("counterparty_id").agg(_rows().alias("_total"))
    ranked = rank_desc(drivers, ["counterparty_id", "driver_type"], "breaches", "driver_rank")
    ranked = join_null_safe(ranked.where(F.col("driver_rank") <= k), totals, ["counterparty_id"])
    return ranked.select("counterparty_id", "driver_type", "driver", "breaches",
                         pct(F.col("breaches"), F.col("_total")).alias("share_of_breaches_pct"), "driver_rank")


def counterparty_onboarding_cohorts(clean: DataFrame, counterparties: DataFrame) -> DataFrame:
    """Fail and breach figures of counterparties grouped by onboarding year.

    Fail rows join the counterparty table on the exact id; rows whose
    counterparty is unknown or has no onboarding date form the NULL cohort.
    """
    cps = broadcast_if_small(counterparties.select(
        "counterparty_id", F.year("onboarded_on").cast("int").alias("onboarding_year")).dropDuplicates(["counterparty_id"]))
    rows = clean.join(cps, "counterparty_id", "left")
    return rows.groupBy("onboarding_year").agg(
        F.countDistinct("counterparty_id").alias("counterparties"),
        _rows().alias("fail_records"),
        rnd(F.sum("fail_value_usd") / F.lit(1e6), 2).alias("fail_value_M"),
        rnd(F.avg("fail_rate_pct"), 4).alias("avg_fail_rate"),
        rnd(_breach_pct(), 2).alias("slo_breach_pct"),
    )


# ------------------------------------------------- breaches against expectation

def counterparty_adjusted_breaches(clean: DataFrame) -> DataFrame:
    """Each counterparty's SLO breaches against those that its mix of securities and regimes leads one to expect.

    A stratum holds all rows of one settlement regime, sector and cap tier, NULL being a value. The expected
    breaches of a row are its stratum's breach rate over all counterparties.
    """
    stratum = ["is_post_t1", "sector", "market_cap_tier"]
    breaches = F.count_if(F.col("slo_breach") == 1)
    own = clean.where(F.col("slo_breach").isNotNull()).groupBy("counterparty_id", *stratum).agg(_rows().alias("rows"), breaches.alias("breaches"))
    everyone = own.groupBy(*stratum).agg(F.sum("rows").alias("all_rows"), F.sum("breaches").alias("all_breaches"))
    rows, every, bad = F.col("rows"), F.col("all_rows"), F.col("all_breaches")
    sums = join_null_safe(own, everyone, stratum, "inner").groupBy("counterparty_id").agg(
        F.sum("rows").alias("records"), F.sum("breaches").alias("breaches"), F.sum(rows * bad / every).alias("expected_breaches"),
        F.sqrt(F.sum(rows * (bad / every) * ((every - bad) / every))).alias("_spread"))
    above = F.col("breaches") - F.col("expected_breaches")
    return sums.select("counterparty_id", "records", "breaches", "expected_breaches", safe_div(F.col("breaches"), F.nullif("expected_breaches", F.lit(0.0))).alias("breach_ratio"),
                       rnd(safe_div(above, F.nullif("_spread", F.lit(0.0))), 3).alias("z_score"))
