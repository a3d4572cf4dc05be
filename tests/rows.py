"""Fail records made up for the tests."""

import datetime as dt

from failwatch.schema import FAIL_RECORD_SCHEMA

D = dt.date


def fails(spark, rows):
    """Fail records from partial dicts; unspecified columns get plain valid values."""
    base = dict(settlement_date=D(2024, 3, 4), ticker="AAA", sector="Energy", market_cap_tier="large",
                asset_class="Energy Equity", counterparty_id="CP00001", counterparty_type="Hedge Fund",
                counterparty_size="large", quantity_failed=1000, price_usd=10.0, fail_value_usd=10000.0,
                daily_volume_shares=1000000, fail_rate_pct=0.1, days_failed_consecutive=1, settlement_lag_days=2,
                slo_breach=0, threshold_flag=0, fail_reason="Booking Error", regime_base_mult=1.0, is_post_t1=0,
                received_at=dt.datetime(2024, 3, 5, 6, 0))
    out = []
    for r in rows:
        row = dict(base, **r)
        out.append(tuple(row[f.name] for f in FAIL_RECORD_SCHEMA.fields))
    return spark.createDataFrame(out, FAIL_RECORD_SCHEMA)
