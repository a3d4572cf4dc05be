"""Fail-rate series and per-series seasonal ARIMA forecasts.

Spark aggregates the fact into one long-form series per key (counterparty,
security, or the whole portfolio), shuffles by key, and fits every series in
parallel, a bounded number of them in each task. A series has at most one point per day of the
span, so a task's memory does not grow with the fact. A series that is too
short, constant or does not converge yields a ``failed`` status row and does not
affect the others.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from failwatch.functions import sarima
from failwatch.functions.numeric import safe_div
from failwatch.session import scratch_path, ship_package
from failwatch.sources.sinks import write_table

MIN_POINTS = 20
STEPS = 30
SEASON = 5
# Series that a task fits side by side: enough to keep array operations busy, few enough for its memory.
SERIES_PER_TASK = 1000


def fail_rate_series(clean: DataFrame, keys: list[str]) -> DataFrame:
    """Daily mean fail rate per key; days without rows are absent, not filled."""
    return clean.groupBy(*keys, "settlement_date").agg(
        F.avg("fail_rate_pct").alias("value"), F.count("fail_rate_pct").alias("points"))


def _weekdays_after(last: dt.date, n: int, holidays: frozenset = frozenset()) -> list[dt.date]:
    out, d = [], last
    while len(out) < n:
        d = d + dt.timedelta(days=1)
        if d.weekday() < 5 and d not in holidays:
            out.append(d)
    return out


def _result_schema(key_fields: list[T.StructField]) -> T.StructType:
    return T.StructType(key_fields + [
        T.StructField("kind", T.StringType(), False),
        T.StructField("step", T.IntegerType(), True),
        T.StructField("point_date", T.DateType(), True),
        T.StructField("actual", T.DoubleType(), True),
        T.StructField("value", T.DoubleType(), True),
        T.StructField("lower", T.DoubleType(), True),
        T.StructField("upper", T.DoubleType(), True),
        T.StructField("status", T.StringType(), False),
    ])


def _fit_one(keys: list[str], steps: int, season: int, min_points: int, holidays: frozenset, z: float):
    """Result rows for one frame of series, which are fitted side by side."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        groups = [g.sort_values("settlement_date") for _, g in pdf.groupby(keys, dropna=False, sort=False)]
        points = [g.dropna(subset=["value"]) for g in groups]
        values = [g["value"].to_numpy(dtype=float) for g in points]
        usable = [i for i, y in enumerate(values) if len(y) >= min_points and np.ptp(y) > 0.0]
        found = {}
        if usable:
            chosen = [values[i] for i in usable]
            try:
                found = dict(zip(usable, sarima.forecast(chosen, sarima.fit(chosen, season), steps, season, z)))
            except sarima.NotConverged:
                pass  # no series of this frame settled
        rows = []
        for i, group in enumerate(groups):
            key_vals = {k: group[k].iloc[0] for k in keys}
            if i not in found or not all(np.all(np.isfinite(x)) for x in found[i][1:]):
                rows.append(pd.DataFrame([dict(key_vals, kind="forecast", status="failed")]))
                continue
            fitted, mean, lo, hi = found[i]
            dates = list(points[i]["settlement_date"])
            n = len(dates)
            rows.append(pd.DataFrame(dict(
                key_vals, kind=["fitted"] * n + ["forecast"] * steps, step=[None] * n + list(range(1, steps + 1)),
                point_date=dates + _weekdays_after(pd.Timestamp(dates[-1]).date(), steps, holidays),
                actual=np.r_[values[i], np.full(steps, np.nan)], value=np.r_[fitted, mean],
                lower=np.r_[np.full(n, np.nan), lo], upper=np.r_[np.full(n, np.nan), hi], status="ok")))
        columns = [*keys, "kind", "step", "point_date", "actual", "value", "lower", "upper", "status"]
        return pd.concat([r.reindex(columns=columns).astype(object) for r in rows], ignore_index=True)
    return run


def fit_series(series: DataFrame, keys: list[str], steps: int = STEPS, season: int = SEASON,
               min_points: int = MIN_POINTS, holidays: list[dt.date] | None = None,
               alpha: float = 0.10) -> DataFrame:
    """Fitted and forecast rows for every key's series (``kind`` tells them apart).

    Forecast dates are the weekdays after each series' last date; pass
    ``holidays`` (a short list of closure dates) to skip them as well. The
    interval covers 1 - ``alpha`` of the forecast distribution.
    """
    z = NormalDist().inv_cdf(1.0 - alpha / 2.0)
    spark = series.sparkSession
    ship_package(spark)
    key_fields = [series.schema[k] for k in keys]
    schema = _result_schema([T.StructField(f.name, f.dataType, True) for f in key_fields])
    series = write_table(series.select(*keys, "settlement_date", "value"), scratch_path(spark, "series"))
    # Every task fits its series side by side. An explicit partition count keeps
    # adaptive execution from coalescing the small table into one task.
    width = max(spark.sparkContext.defaultParallelism, math.ceil(series.select(*keys).distinct().count() / SERIES_PER_TASK))
    fit = _fit_one(keys, steps, season, min_points, frozenset(holidays or ()), z)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = list(frames)
        if sum(map(len, held)):
            yield fit(pd.concat(held, ignore_index=True))

    return series.repartition(width, *keys).mapInPandas(run, schema)


def forecasts(fitted: DataFrame, keys: list[str]) -> DataFrame:
    """Forecast rows: (keys, step, forecast_date, forecast, lower, upper, status)."""
    return fitted.where(F.col("kind") == "forecast").select(
        *keys, "step", F.col("point_date").alias("forecast_date"), F.col("value").alias("forecast"),
        "lower", "upper", "status")


def forecast_mape(fitted: DataFrame, keys: list[str], burn_in: int = 0) -> DataFrame:
    """In-sample MAPE per key over points with a non-zero actual.

    The first fitted value of a differenced model carries no history (it is
    0); ``burn_in`` leaves out that many leading points of each series.
    """
    rows = fitted.where(F.col("kind") == "fitted")
    if burn_in:
        order = Window.partitionBy(*keys).orderBy("point_date")
        rows = rows.withColumn("_pos", F.row_number().over(order)).where(F.col("_pos") > burn_in)
    rows = rows.where(F.col("actual") != 0)
    err = safe_div(F.abs(F.col("actual") - F.col("value")), F.abs(F.col("actual")))
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("points"),
                                   (F.lit(100.0) * F.avg(err)).alias("mape_pct"))


def portfolio_series(clean: DataFrame) -> DataFrame:
    """The whole-portfolio daily mean rate, as a series with a constant key."""
    return fail_rate_series(clean, []).withColumn("series", F.lit("portfolio"))


def backtest(series: DataFrame, min_history: int = 120, steps: int = STEPS, naive_points: int = 5) -> DataFrame:
    """Forecasts from past month ends, each set against what happened.

    ``series`` holds one row per ``settlement_date`` with its ``value``. An origin is a month's last
    date with at least ``min_history`` points up to it and ``steps`` after it. Every origin gets its own
    history, without later points, and all are fitted in parallel. ``naive`` is the mean of the last
    ``naive_points`` points. A fit that fails leaves its forecasts NULL and does not affect other origins.
    """
    # One row per day of the data, so these windows are small.
    by_date = Window.orderBy("settlement_date")
    points = (series.where(F.col("value").isNotNull())
              .select("settlement_date", "value", F.row_number().over(by_date).alias("n"), F.count(F.lit(1)).over(Window.partitionBy()).alias("total")))
    month_end = F.max("settlement_date").over(Window.partitionBy(F.trunc("settlement_date", "month")))
    origins = (points.withColumn("_end", month_end)
               .where((F.col("settlement_date") == F.col("_end")) & (F.col("n") >= min_history) & (F.col("total") - F.col("n") >= steps))
               .select(F.col("settlement_date").alias("origin_date"), F.col("n").alias("origin")))
    origins = F.broadcast(origins)
    history = points.join(origins, F.col("n") <= F.col("origin"))
    naive = history.where(F.col("n") > F.col("origin") - naive_points).groupBy("origin_date").agg(F.avg("value").alias("naive"))
    ahead = F.col("n") - F.col("origin")
    actual = points.join(origins, ahead.between(1, steps)).select(
        "origin_date", ahead.cast("int").alias("step"), F.col("settlement_date").alias("target_date"), F.col("value").alias("actual"))
    fitted = forecasts(fit_series(history, ["origin_date"], steps), ["origin_date"])
    good = fitted.where("status = 'ok'").select("origin_date", "step", "forecast", "lower", "upper")
    return (actual.join(naive, "origin_date").join(good, ["origin_date", "step"], "left")
            .select("origin_date", "step", "target_date", "actual", "forecast", "lower", "upper", "naive",
                    F.when(F.col("forecast").isNull(), "failed").otherwise("ok").alias("status")))
