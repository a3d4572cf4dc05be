"""failwatch: Spark analytics for failed trade settlements.

The library loads and validates fail records, enriches them with trading
calendars, stress regimes and fail streaks, builds the daily, counterparty,
sector and root-cause reports, forecasts fail rates per series in parallel,
and trains, evaluates and explains a boosted-tree model of deadline (SLO)
breaches. Every operator is a function from DataFrames to a DataFrame, so
Catalyst plans and distributes the work.
"""

__version__ = "0.1.0"
