"""Properties of the reports over generated fail records (hypothesis)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from failwatch.operators import quality, reports
from failwatch.operators.clean import build_clean, rejected_rows
from failwatch.schema import FAIL_RECORD_SCHEMA

from compare import assert_same_rows

# Generated rows are made up for the test; NULLs and repeats are deliberate.
REASONS = st.sampled_from(["Booking Error", "Custodian Delay", "Stock Loan Recall", None])
SECTORS = st.sampled_from(["Energy", "ETF", "Financials", None])
TYPES = st.sampled_from(["Hedge Fund", "Custodian Bank", None])
CPS = st.sampled_from(["CP00001", "CP00002", "CP00003", "CP00004", None])

row = st.tuples(
    st.dates(dt.date(2024, 5, 20), dt.date(2024, 6, 7)),
    st.sampled_from(["AAA", "BBB", "CCC", None]), SECTORS, CPS, TYPES,
    st.one_of(st.none(), st.integers(-5, 200000)),
    st.one_of(st.none(), st.floats(-1, 500, allow_nan=False).map(lambda v: round(v, 2))),
    st.one_of(st.none(), st.integers(-1, 12)),
    st.one_of(st.none(), st.integers(0, 1)),
    st.integers(1, 12), REASONS,
    st.one_of(st.none(), st.floats(0, 50, allow_nan=False).map(lambda v: round(v, 4))),
)


def _frame(spark, rows):
    out = []
    for d, tk, sec, cp, cpt, q, p, lag, breach, streak, reason, rate in rows:
        value = None if q is None or p is None else round(q * p, 2)
        out.append((d, tk, sec, "large", None if sec is None else sec + " Equity", cp, cpt, "large", q, p, value,
                    1000000, rate, streak, lag, breach, 0, reason, 1.0, int(d >= dt.date(2024, 5, 28)),
                    dt.datetime(2024, 6, 10)))
    return spark.createDataFrame(out, FAIL_RECORD_SCHEMA)


SETTINGS = settings(max_examples=6, deadline=None, derandomize=True, database=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(row, min_size=1, max_size=40))
def test_clean_and_rejects_partition_the_input(spark, rows):
    raw = _frame(spark, rows)
    clean = build_clean(raw)
    assert clean.count() + rejected_rows(raw).count() == len(rows)
    summary = quality.slo_summary(clean).agg(F.sum("records")).first()[0] or 0
    assert summary == clean.count()


@SETTINGS
@given(st.lists(row, min_size=1, max_size=40))
def test_rollup_levels_have_equal_totals(spark, rows):
    clean = build_clean(_frame(spark, rows))
    n = clean.count()
    totals = {r["grouping_level"]: r["n"] for r in reports.fail_reason_rollup(clean)
              .groupBy("grouping_level").agg(F.sum("records").alias("n")).collect()}
    assert totals[7] == n
    for level in (0, 1, 3):
        assert totals.get(level, 0) == n


@SETTINGS
@given(st.lists(row, min_size=1, max_size=40))
def test_shares_sum_to_about_100_and_scores_lie_in_unit_range(spark, rows):
    clean = build_clean(_frame(spark, rows))
    shares = reports.sector_fail_analysis(clean).groupBy("is_post_t1").agg(
        F.sum("pct_of_total_fails").alias("s"), F.count(F.lit(1)).alias("g"), F.sum("fail_value_M").alias("v"))
    for r in shares.collect():
        if r["s"] is not None and r["v"]:
            assert abs(r["s"] - 100.0) <= 0.005 * r["g"] + 1e-9
    for r in reports.counterparty_risk_ranking(clean).collect():
        assert 0.0 <= r["composite_risk_score"] <= 1.0 and 1 <= r["risk_quartile"] <= 4
    for r in reports.counterparty_efficiency(clean).collect():
        assert 0.0 <= r["efficiency_score"] <= 1.0


@SETTINGS
@given(st.lists(row, min_size=1, max_size=40))
def test_reports_do_not_change_under_repartition(spark, rows):
    raw = _frame(spark, rows)
    for build in (reports.daily_portfolio_health, reports.fail_reason_analysis, reports.slo_breach_attribution):
        a = build(build_clean(raw)).collect()
        b = build(build_clean(raw.repartition(5))).collect()
        assert_same_rows(a, b)
