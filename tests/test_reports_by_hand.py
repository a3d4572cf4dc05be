"""Reports on a few records, each expected value worked out by hand."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from failwatch.operators import enrich, model, quality, reports
from failwatch.operators.clean import build_clean, clean_rows
from failwatch.schema import COUNTERPARTIES_SCHEMA, HOLIDAYS_SCHEMA, SECURITIES_SCHEMA

from rows import D, fails


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def raw(spark):
    """Party A breaches once in two fails, B never, and one record has no party; two invalid records count in audits only."""
    return fails(spark, [
        dict(counterparty_id="A", slo_breach=1, settlement_lag_days=4, fail_value_usd=3e6, fail_rate_pct=1.0, fail_reason="z", threshold_flag=1),
        dict(counterparty_id="A", fail_value_usd=1e6, fail_rate_pct=3.0, fail_reason="Z", is_post_t1=1, settlement_date=D(2024, 6, 3)),
        dict(counterparty_id="B", fail_value_usd=8e6, fail_rate_pct=None, fail_reason="z", ticker="aaa"),
        dict(counterparty_id=None, fail_value_usd=None, fail_rate_pct=2.0, fail_reason=None, is_post_t1=None, settlement_date=D(2024, 3, 5)),
        dict(counterparty_id="C", quantity_failed=0, settlement_date=D(2024, 3, 7)), dict(ticker=None, price_usd=None, settlement_date=D(2024, 3, 9))])


@pytest.fixture(scope="module")
def daily(spark):
    """Ten days of the health report with made-up figures."""
    scores = [2.0, -2.0, 2.001, -2.5, None, 0.0, 0.0, 0.0, 0.0, 0.0]
    compliance = [95.0, 94.99, 90.0, 89.99, 100.0, 100.0, 100.0, 100.0, 100.0, None]
    rows = [(D(2024, 3, i + 1), 1.0, 0.5, z, c, 0.25, 99.0) for i, (z, c) in enumerate(zip(scores, compliance))]
    return spark.createDataFrame(rows, "settlement_date date, regime_base_mult double, avg_fail_rate_pct double, fail_rate_zscore double, "
                                       "rolling_7d_slo_pct double, rolling_7d_avg_fail_rate double, slo_compliance_pct double").repartition(3)


def test_counterparty_rankings_by_period(raw):
    clean = build_clean(raw)
    by_regime = {(r.is_post_t1, r.counterparty_id): tuple(r[4:]) for r in reports.counterparty_risk_by_regime(clean).collect()}
    # Before the cutover A breaches and has a rate, B has the higher value. In ascending order NULL comes last, so a missing rate ranks highest.
    assert by_regime == {(0, "A"): (1, 3.0, 100.0, 1.0, 2, 0.4), (0, "B"): (1, 8.0, 0.0, None, 1, 0.6), (1, "A"): (1, 1.0, 0.0, 3.0, 1, 0.0), (None, None): (1, None, 0.0, 2.0, 1, 0.0)}
    months = {(r.month_start.month, r.counterparty_id): (r.rank_by_value, r.risk_quartile) for r in reports.counterparty_monthly_scorecard(clean).collect()}
    assert months == {(3, "B"): (1, 1), (3, "A"): (2, 2), (3, None): (3, 3), (6, "A"): (1, 1)}


def test_model_codes_features_and_weights(spark, raw):
    clean = clean_rows(raw)
    codes = {(r.column_name, r.value): r.code for r in model.encode_labels(clean).collect()}
    assert codes == {("fail_reason", "Z"): 0, ("fail_reason", "z"): 1, ("counterparty_id", "A"): 0, ("counterparty_id", "B"): 1,
                     ("sector", "Energy"): 0, ("counterparty_type", "Hedge Fund"): 0}
    got = [tuple(r) for r in model.breach_features(clean).collect() if r.fail_rate_pct == 2.0]
    assert got == [(2.0, None, pytest.approx(math.log(1001)), 1, 10.0, None, None, 0, 0, 1, None, 1.0, 0)]
    labels = spark.createDataFrame([(0,), (0,), (0,), (1,), (1,)], "slo_breach int")
    assert tuple(model.class_weights(labels).first()) == (3, 2, 1.5)
    assert tuple(model.class_weights(labels.where("slo_breach = 0")).first()) == (3, 0, None)


def test_reference_lookups_are_exact(spark, raw):
    securities = spark.createDataFrame([("AAA", "1", "n", "ETF", "mid", 1, None)], SECURITIES_SCHEMA)
    parties = spark.createDataFrame([("A", "n", "Prime Broker", None, D(2020, 1, 1))], COUNTERPARTIES_SCHEMA)
    assert rows_of(quality.unknown_reference_keys(raw, securities, parties)) == [("counterparty", "B", 1), ("counterparty", "C", 1), ("counterparty", "CP00001", 1), ("ticker", "aaa", 1)]
    got = {r[:2]: r[2:] for r in rows_of(enrich.enrich_dimensions(raw, securities, parties))}
    assert got["AAA", "A"] == ("ETF", "mid", "ETF", "Prime Broker", None) and got["aaa", "B"] == (None,) * 5 and len(got) == 5


def test_repeated_keys_tell_copies_from_restatements(spark):
    late = dt.datetime(2024, 3, 9)
    rows = fails(spark, [{}, {}, dict(quantity_failed=5, received_at=late), dict(ticker="once"), dict(ticker=None), dict(ticker=None)])
    assert rows_of(quality.repeated_fail_keys(rows)) == [(D(2024, 3, 4), "AAA", "CP00001", 3, 2, dt.datetime(2024, 3, 5, 6), late)]


def test_missing_days_count_invalid_records_as_present(spark, raw):
    holidays = spark.createDataFrame([(D(2024, 3, 8), None)], HOLIDAYS_SCHEMA)
    calendar = enrich.trading_calendar(spark, holidays, D(2024, 3, 4), D(2024, 3, 12))
    assert [r[0].day for r in rows_of(quality.missing_trading_days(raw, calendar))] == [11, 12, 6]


def test_enriched_record(spark):
    """A fifth day in a row with 10,000 shares: every derived column of the stored record is wrong."""
    securities = spark.createDataFrame([("AAA", "1", "n", "Energy", None, 1, None)], SECURITIES_SCHEMA)
    parties = spark.createDataFrame([("CP00001", "n", "Prime Broker", "small", D(2020, 1, 1))], COUNTERPARTIES_SCHEMA)
    regimes = spark.createDataFrame([("r", None, None, 1.4)], "regime_label string, regime_start date, regime_end date, regime_base_mult double")
    rows = fails(spark, [dict(settlement_date=D(2024, 6, d), quantity_failed=10_000, price_usd=1.005, daily_volume_shares=0, settlement_lag_days=4,
                              sector="x", fail_value_usd=1.0, slo_breach=0, is_post_t1=0) for d in (3, 4, 5, 6, 7)])
    calendar = enrich.trading_calendar(spark, spark.createDataFrame([], HOLIDAYS_SCHEMA))
    last = enrich.enrich_fail_records(rows, securities, parties, calendar, regimes).orderBy(F.desc("settlement_date")).first()
    assert last[:20] == (D(2024, 6, 7), "AAA", "Energy", None, "Energy Equity", "CP00001", "Prime Broker", "small", 10_000, 1.005, 10050.0, 0, 1e6, 5, 4, 1, 1,
                         "Booking Error", 1.4, 1)
