"""Per-series seasonal ARIMA forecasting."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from failwatch.functions import sarima
from failwatch.operators import forecast


def simulate(n, phi, sphi, theta, stheta, seed, s=5):
    rng = np.random.default_rng(seed)
    e = rng.normal(0, 1, n + 200)
    w = np.zeros(n + 200)
    for t in range(n + 200):
        v = e[t]
        if t >= 1:
            v += phi * w[t - 1] + theta * e[t - 1]
        if t >= s:
            v += sphi * w[t - s] + stheta * e[t - s]
        if t >= s + 1:
            v += -phi * sphi * w[t - s - 1] + theta * stheta * e[t - s - 1]
        w[t] = v
    return np.cumsum(w[200:]) + 50.0


def test_kernel_recovers_coefficients():
    true = np.array([0.5, 0.3, -0.4, 0.2])
    est = sarima.fit(simulate(3000, *true, seed=1))
    np.testing.assert_allclose(est, true, atol=0.08)


def test_interval_covers_about_ninety_percent():
    hits = total = 0
    for seed in range(30):
        y = simulate(330, 0.3, 0.2, -0.5, 0.1, seed=100 + seed)
        params = sarima.fit(y[:300])
        _, _, lo, hi = sarima.forecast(y[:300], params, 30)
        hits += int(np.sum((y[300:] >= lo) & (y[300:] <= hi)))
        total += 30
    assert 0.8 <= hits / total <= 0.98


def _series_frame(spark, series):
    rows = []
    start = dt.date(2024, 1, 1)
    for key, y in series.items():
        for i, v in enumerate(y):
            rows.append((key, start + dt.timedelta(days=i), float(v)))
    return spark.createDataFrame(rows, "counterparty_id string, settlement_date date, value double")


def test_many_series_fit_in_parallel_and_short_one_fails_alone(spark):
    series = {f"CP{k:05d}": simulate(120, 0.3, 0.1, -0.5, 0.1, seed=k) for k in range(6)}
    series["CPSHORT"] = np.array([1.0, 2.0, 3.0])
    series["CPFLAT"] = np.full(40, 2.5)
    fitted = forecast.fit_series(_series_frame(spark, series), ["counterparty_id"])
    fc = forecast.forecasts(fitted, ["counterparty_id"]).toPandas()
    status = fc.groupby("counterparty_id")["status"].first().to_dict()
    assert status["CPSHORT"] == "failed" and status["CPFLAT"] == "failed"
    assert fc[fc.counterparty_id == "CPSHORT"].shape[0] == 1
    ok = fc[fc.status == "ok"]
    assert set(ok.counterparty_id) == {f"CP{k:05d}" for k in range(6)}
    assert (ok.groupby("counterparty_id").size() == 30).all()
    assert (ok.lower <= ok.forecast).all() and (ok.forecast <= ok.upper).all()
    dates = ok[ok.counterparty_id == "CP00000"].sort_values("step").forecast_date.tolist()
    assert all(d.weekday() < 5 for d in dates)


def test_series_fitted_together_match_each_fitted_alone():
    series = [simulate(n, 0.3, 0.1, -0.5, 0.1, seed=n) for n in (60, 150, 90)]
    params = sarima.fit(series)
    for y, row, together in zip(series, params, sarima.forecast(series, params, 30)):
        np.testing.assert_allclose(row, sarima.fit(y), atol=1e-5)
        for a, b in zip(together, sarima.forecast(y, row, 30)):
            np.testing.assert_allclose(a, b, rtol=1e-9)


def test_number_of_searches_does_not_grow_with_the_number_of_series(monkeypatch):
    searches, search = [], sarima.nelder_mead
    monkeypatch.setattr(sarima, "nelder_mead", lambda *args, **named: searches.append(1) or search(*args, **named))
    rows = pd.concat([pd.DataFrame({"key": str(k), "settlement_date": pd.date_range("2024-01-01", periods=60), "value": simulate(60, 0.3, 0.1, -0.5, 0.1, seed=k)})
                      for k in range(12)])
    got = forecast._fit_one(["key"], 30, 5, 20, frozenset(), 1.6)(rows)
    assert set(got["status"]) == {"ok"} and (got[got["kind"] == "forecast"].groupby("key").size() == 30).all() and got["key"].nunique() == 12
    assert len(searches) == 2


def test_mape_skips_zero_actuals(spark):
    rows = spark.createDataFrame(
        [("a", "fitted", 0.0, 1.0), ("a", "fitted", 2.0, 1.0), ("a", "fitted", 4.0, 5.0)],
        "series string, kind string, actual double, value double")
    out = forecast.forecast_mape(rows, ["series"]).first()
    assert out["points"] == 2
    assert out["mape_pct"] == pytest.approx(37.5)


def test_series_is_daily_mean_without_filling(spark):
    clean = spark.createDataFrame(
        [("A", dt.date(2024, 1, 2), 1.0), ("A", dt.date(2024, 1, 2), 3.0), ("A", dt.date(2024, 1, 5), None),
         (None, dt.date(2024, 1, 3), 2.0)],
        "counterparty_id string, settlement_date date, fail_rate_pct double")
    got = {(r["counterparty_id"], r["settlement_date"]): (r["value"], r["points"])
           for r in forecast.fail_rate_series(clean, ["counterparty_id"]).collect()}
    assert got[("A", dt.date(2024, 1, 2))] == (2.0, 2)
    assert got[("A", dt.date(2024, 1, 5))] == (None, 0)
    assert got[(None, dt.date(2024, 1, 3))] == (2.0, 1)


def test_forecast_dates_can_skip_holidays_and_mape_burn_in(spark):
    series = {"CP1": simulate(60, 0.3, 0.1, -0.5, 0.1, seed=11)}
    frame = _series_frame(spark, series)
    last = max(r["settlement_date"] for r in frame.collect())
    first_weekday = forecast._weekdays_after(last, 1)[0]
    fitted = forecast.fit_series(frame, ["counterparty_id"], holidays=[first_weekday])
    dates = [r["forecast_date"] for r in forecast.forecasts(fitted, ["counterparty_id"]).collect()]
    assert first_weekday not in dates and len(dates) == 30
    full = forecast.forecast_mape(fitted, ["counterparty_id"]).first()
    trimmed = forecast.forecast_mape(fitted, ["counterparty_id"], burn_in=1).first()
    assert trimmed["points"] == full["points"] - 1


def test_search_that_does_not_settle_is_a_failed_forecast(spark, monkeypatch):
    y = simulate(120, 0.3, 0.1, -0.5, 0.1, seed=4)
    with pytest.raises(sarima.NotConverged):
        sarima.fit(y, max_evals=20)

    def give_up(y, s):
        raise sarima.NotConverged("no maximum found")
    monkeypatch.setattr(sarima, "fit", give_up)
    rows = pd.DataFrame({"key": "a", "settlement_date": pd.date_range("2024-01-01", periods=len(y)), "value": y})
    assert list(forecast._fit_one(["key"], 30, 5, 20, frozenset(), 1.6)(rows)["status"]) == ["failed"]


def test_backtest_sees_no_later_points(spark):
    y = simulate(300, 0.3, 0.1, -0.5, 0.1, seed=9)
    series = _series_frame(spark, {"a": y}).drop("counterparty_id")
    got = forecast.backtest(series).orderBy("origin_date", "step").collect()
    # 300 days from 1 January: April ends on day 121, September on day 274, which leaves fewer than 30 days.
    origins = [dt.date(2024, m, d) for m, d in ((4, 30), (5, 31), (6, 30), (7, 31), (8, 31))]
    assert [(r.origin_date, r.step) for r in got] == [(o, s) for o in origins for s in range(1, 31)]
    first = got[0]
    assert first.target_date == dt.date(2024, 5, 1) and first.actual == pytest.approx(y[121]) and first.naive == pytest.approx(y[116:121].mean())
    assert all(r.status == "ok" and r.lower <= r.forecast <= r.upper for r in got)
    changed = _series_frame(spark, {"a": np.r_[y[:121], y[121:] * 3 + 7]}).drop("counterparty_id")
    again = forecast.backtest(changed).where(F.col("origin_date") == origins[0]).orderBy("step").collect()
    assert [(r.forecast, r.lower, r.upper, r.naive) for r in again] == [(r.forecast, r.lower, r.upper, r.naive) for r in got[:30]]


def test_backtest_goes_on_after_a_failed_origin(spark):
    y = np.r_[np.full(125, 2.0), simulate(100, 0.3, 0.1, -0.5, 0.1, seed=2)]
    got = forecast.backtest(_series_frame(spark, {"a": y}).drop("counterparty_id")).collect()
    status = {r.origin_date: (r.status, r.forecast is None) for r in got}
    assert status == {dt.date(2024, 4, 30): ("failed", True), dt.date(2024, 5, 31): ("ok", False), dt.date(2024, 6, 30): ("ok", False)}
