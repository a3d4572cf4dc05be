"""Declared schemas of the input tables and the fixed business constants."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

# The fail record as delivered: 20 business columns plus the arrival time.
FAIL_RECORD_SCHEMA = T.StructType([
    T.StructField("settlement_date", T.DateType(), True),
    T.StructField("ticker", T.StringType(), True),
    T.StructField("sector", T.StringType(), True),
    T.StructField("market_cap_tier", T.StringType(), True),
    T.StructField("asset_class", T.StringType(), True),
    T.StructField("counterparty_id", T.StringType(), True),
    T.StructField("counterparty_type", T.StringType(), True),
    T.StructField("counterparty_size", T.StringType(), True),
    T.StructField("quantity_failed", T.LongType(), True),
    T.StructField("price_usd", T.DoubleType(), True),
    T.StructField("fail_value_usd", T.DoubleType(), True),
    T.StructField("daily_volume_shares", T.LongType(), True),
    T.StructField("fail_rate_pct", T.DoubleType(), True),
    T.StructField("days_failed_consecutive", T.IntegerType(), True),
    T.StructField("settlement_lag_days", T.IntegerType(), True),
    T.StructField("slo_breach", T.IntegerType(), True),
    T.StructField("threshold_flag", T.IntegerType(), True),
    T.StructField("fail_reason", T.StringType(), True),
    T.StructField("regime_base_mult", T.DoubleType(), True),
    T.StructField("is_post_t1", T.IntegerType(), True),
    T.StructField("received_at", T.TimestampType(), True),
])

FAIL_COLUMNS = [f.name for f in FAIL_RECORD_SCHEMA.fields]
BUSINESS_COLUMNS = FAIL_COLUMNS[:-1]
FAIL_KEY = ["settlement_date", "ticker", "counterparty_id"]

# One parsed line of the regulator's fail feed.
FEED_SCHEMA = T.StructType([
    T.StructField("settlement_date", T.DateType(), True),
    T.StructField("cusip", T.StringType(), True),
    T.StructField("ticker", T.StringType(), True),
    T.StructField("quantity_failed", T.LongType(), True),
    T.StructField("description", T.StringType(), True),
    T.StructField("price_usd", T.DoubleType(), True),
])

SECURITIES_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType(), True),
    T.StructField("cusip", T.StringType(), True),
    T.StructField("security_name", T.StringType(), True),
    T.StructField("sector", T.StringType(), True),
    T.StructField("market_cap_tier", T.StringType(), True),
    T.StructField("shares_outstanding", T.LongType(), True),
    T.StructField("listed_on", T.DateType(), True),
])

COUNTERPARTIES_SCHEMA = T.StructType([
    T.StructField("counterparty_id", T.StringType(), True),
    T.StructField("counterparty_name", T.StringType(), True),
    T.StructField("counterparty_type", T.StringType(), True),
    T.StructField("counterparty_size", T.StringType(), True),
    T.StructField("onboarded_on", T.DateType(), True),
])

HOLIDAYS_SCHEMA = T.StructType([
    T.StructField("holiday_date", T.DateType(), True),
    T.StructField("holiday_name", T.StringType(), True),
])

REGIMES_SCHEMA = T.StructType([
    T.StructField("regime_label", T.StringType(), True),
    T.StructField("regime_start", T.DateType(), True),
    T.StructField("regime_end", T.DateType(), True),
    T.StructField("regime_base_mult", T.DoubleType(), True),
])

# Reporting span and the move from two-day to next-day settlement.
SPAN_START = dt.date(2024, 1, 2)
SPAN_END = dt.date(2025, 6, 30)
T1_CUTOVER = dt.date(2024, 5, 28)

# Clean-row rule: lag must lie in this closed range.
MIN_LAG, MAX_LAG = 1, 10

# Persistent-fail threshold: streak days and shares.
THRESHOLD_DAYS = 5
THRESHOLD_SHARES = 10_000

# Breach flag: a settlement lag of this many days or more breaches the SLO.
BREACH_LAG = 4

# Sectors whose asset class is the sector itself rather than "<sector> Equity".
FUND_SECTORS = ("ETF", "Bond ETF")

# Published industry fail rate (percent) that the daily rate is compared with.
INDUSTRY_FAIL_RATE_PCT = 2.12
# The same for groups of securities: all, exchange-traded funds, and others.
INDUSTRY_RATES = {"all": INDUSTRY_FAIL_RATE_PCT, "etf": 6.0, "non_etf": 2.0}
