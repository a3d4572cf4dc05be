"""Portfolio forecast run: series, fit, stored fitted and forecast rows, in-sample error."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame

from failwatch.operators import forecast
from failwatch.sources.sinks import write_table


@dataclass
class ForecastRun:
    rows: DataFrame
    forecast: DataFrame
    mape: DataFrame
    status: DataFrame


def run_portfolio_forecast(clean: DataFrame, out_dir: str) -> ForecastRun:
    """Fit the portfolio daily fail rate; a failed fit is a status, not an error."""
    series = forecast.portfolio_series(clean)
    rows = write_table(forecast.fit_series(series, ["series"]), os.path.join(out_dir, "forecast_rows"))
    fc = forecast.forecasts(rows, ["series"])
    status = fc.select("status").distinct()
    ok = fc.where("status = 'ok'").select("step", "forecast_date", "forecast", "lower", "upper")
    mape = forecast.forecast_mape(rows, ["series"]).select("points", "mape_pct")
    return ForecastRun(rows, ok, mape, status)
