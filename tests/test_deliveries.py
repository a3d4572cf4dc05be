"""Current fails, revisions, runs of fail days, buffers and the value audit: what repeated, late and mistyped deliveries do."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from failwatch import jobs
from failwatch.operators import audit, close_out, conform, liquidity, revisions
from failwatch.operators.clean import clean_rows
from failwatch.operators.enrich import trading_calendar
from failwatch.plans.conform import conform_fails
from failwatch.schema import COUNTERPARTIES_SCHEMA, HOLIDAYS_SCHEMA, SECURITIES_SCHEMA
from failwatch.sources.tables import Tables

from rows import D, fails

T = dt.datetime


def securities(spark, tickers):
    return spark.createDataFrame([(t, f"C{i}", t, f"Sector {i}", "mid", 1000, None) for i, t in enumerate(tickers)], SECURITIES_SCHEMA)


def counterparties(spark, ids):
    return spark.createDataFrame([(c, c, "Hedge Fund", None, D(2020, 1, 1)) for c in ids], COUNTERPARTIES_SCHEMA)


def test_keys_match_exactly_or_by_the_only_candidate(spark):
    known = securities(spark, ["AAA", "Bb", "bb ", "ccc", "É"])
    rows = fails(spark, [{"ticker": t} for t in ["AAA", " aaa ", "bb ", "BB", "Ccc", "é", "zzz", None, "", "\tAAA"]])
    got = {r.ticker: r.matched for r in conform.match_keys(rows, known, "ticker").collect()}
    # BB could be either of two keys; only ASCII letters fold and only spaces are trimmed.
    assert got == {"AAA": "AAA", " aaa ": "AAA", "bb ": "bb ", "Ccc": "ccc"}


def test_current_fails_worked_by_hand(spark, tmp_path):
    late = T(2024, 3, 9)
    raw = fails(spark, [
        dict(ticker="AAA", quantity_failed=10), dict(ticker="aaa", quantity_failed=30, received_at=late, sector="wrong"),
        dict(ticker=" AAA", quantity_failed=30, price_usd=9.0, received_at=late), dict(ticker="AAA", quantity_failed=-1, received_at=T(2025, 1, 1)),
        dict(ticker="BBB", counterparty_id="cp1", fail_value_usd=None), dict(ticker="BBB", counterparty_id="cp1", fail_value_usd=None),
        dict(ticker="nope"), dict(ticker=None, counterparty_id="?"), dict(counterparty_id=None)])
    run = conform_fails(raw, securities(spark, ["AAA", "BBB"]), counterparties(spark, ["CP00001", "CP1"]), str(tmp_path))
    got = sorted(map(tuple, run.current.collect()))
    day = D(2024, 3, 4)
    assert got == [(day, "AAA", "CP00001", "Sector 0", "mid", "Hedge Fund", None, 30, 10.0, 10000.0, 2, late, 3),
                   (day, "BBB", "CP1", "Sector 1", "mid", "Hedge Fund", None, 1000, 10.0, None, 2, T(2024, 3, 5, 6), 2)]
    assert sorted((str(r.ticker), str(r.counterparty_id), r.unmatched) for r in run.quarantine.collect()) == [
        ("AAA", "None", "counterparty_id"), ("None", "?", "ticker,counterparty_id"), ("nope", "CP00001", "ticker")]
    again = conform_fails(raw.limit(0), securities(spark, ["AAA"]), counterparties(spark, []), str(tmp_path))
    assert again.current.count() == again.quarantine.count() == 0  # the earlier run's tables are replaced


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_every_valid_record_is_delivered_or_quarantined(spark, sf001, odd_dir, which, tmp_path):
    t = Tables(spark, sf001 if which == "sf0.001" else odd_dir)
    run = conform_fails(t.fails(), t.securities(), t.counterparties(), str(tmp_path / "a"))
    total = run.current.agg(F.coalesce(F.sum("deliveries"), F.lit(0))).first()[0]
    assert total + run.quarantine.count() == clean_rows(t.fails()).count() > 0
    assert run.current.groupBy("settlement_date", "ticker", "counterparty_id").count().where("count > 1").count() == 0
    messy = t.fails().withColumns({"ticker": F.concat(F.lit(" "), F.lower("ticker")), "counterparty_id": F.concat(F.lower("counterparty_id"), F.lit("  "))})
    same = conform_fails(messy, t.securities(), t.counterparties(), str(tmp_path / "b")).current
    assert same.exceptAll(run.current).count() == run.current.exceptAll(same).count() == 0


def test_revisions_worked_by_hand(spark):
    """The day is published on 6 March at 00:00."""
    last, after = T(2024, 3, 5, 23, 59, 59), T(2024, 3, 6)
    raw = fails(spark, [
        dict(ticker="A", quantity_failed=100, fail_value_usd=1000.0), dict(ticker="A", quantity_failed=150, fail_value_usd=1500.0, received_at=after),
        dict(ticker="B", quantity_failed=10, fail_value_usd=None, received_at=last), dict(ticker="B", quantity_failed=10, fail_value_usd=None, received_at=after),
        dict(ticker="C", quantity_failed=7, fail_value_usd=70.0, received_at=after),
        dict(ticker="D", quantity_failed=5, fail_value_usd=50.0), dict(ticker="D", quantity_failed=4, fail_value_usd=90.0),
        dict(ticker=None), dict(ticker="E", settlement_date=D(2024, 3, 7), fail_value_usd=5.0, received_at=T(2024, 4, 1))])
    got = sorted(map(tuple, revisions.report_revisions(raw).collect()))
    assert got == [(D(2024, 3, 4), 3, 4, 115, 172, 1050.0, 1620.0, 1, 1, 54.2857), (D(2024, 3, 7), 0, 1, 0, 1000, 0.0, 5.0, 1, 0, None)]


def holidays(spark, *days):
    return spark.createDataFrame([(d, None) for d in days], HOLIDAYS_SCHEMA)


def test_close_out_dates_worked_by_hand(spark):
    """Friday 24 May 2024, then a holiday Monday, then the cutover on Tuesday."""
    fri, mon, tue, wed = D(2024, 5, 24), D(2024, 5, 27), D(2024, 5, 28), D(2024, 5, 29)
    raw = fails(spark, [
        *[dict(ticker="A", settlement_date=d, quantity_failed=q) for d, q in ((fri, 1), (mon, 9), (tue, 2), (wed, 3), (wed, 5), (wed, 4))],
        dict(ticker="B", settlement_date=tue), dict(ticker="B", settlement_date=D(2024, 5, 25)), dict(ticker=None, settlement_date=D(2024, 6, 28))])
    got = sorted(map(tuple, close_out.close_out_deadlines(raw, holidays(spark, mon, mon)).collect()))
    assert got == [("A", "CP00001", fri, wed, 3, 5, wed, D(2024, 5, 31), 1, 0, 1),
                   ("B", "CP00001", tue, tue, 1, 1000, D(2024, 5, 31), D(2024, 6, 4), 0, 0, 0)]
    assert close_out.close_out_deadlines(raw.limit(0), holidays(spark)).collect() == []


def test_close_out_dates_go_beyond_any_calendar(spark):
    far = D(2031, 12, 31)
    closed = [far + dt.timedelta(k) for k in range(1, 40)]
    got = close_out.close_out_deadlines(fails(spark, [dict(settlement_date=far)]), holidays(spark, *closed)).first()
    assert (got.short_sale_due, got.long_sale_due) == (D(2032, 2, 11), D(2032, 2, 13))


def test_value_audit_counts_every_record_once(spark, odd_dir, tmp_path):
    rows = Tables(spark, odd_dir).fails().count()
    got = {r.column_name: r for r in jobs.upstream_value_audit(spark, odd_dir, str(tmp_path)).collect()}
    assert list(got) != [] and set(got) == set(audit.DERIVED)
    assert all(r.agreeing + r.differing + r.only_upstream + r.only_recomputed == rows for r in got.values())
    written = spark.read.parquet(str(tmp_path / "value_disagreements"))
    assert written.count() == sum(rows - r.agreeing for r in got.values())


def test_value_audit_worked_by_hand(spark):
    """Two equal records and one with a wrong sector, a missing type, a value off by half a cent a share and a wrong flag."""
    sec, cp = securities(spark, ["AAA"]), counterparties(spark, ["CP00001"])
    good = dict(sector="Sector 0", asset_class="Sector 0 Equity", market_cap_tier="mid", counterparty_size=None, regime_base_mult=1.0)
    bad = good | dict(sector="Energy", counterparty_type=None, fail_value_usd=10005.0, fail_rate_pct=0.2, is_post_t1=1, counterparty_size="mid")
    regimes = spark.createDataFrame([("r", None, None, 1.0)], "regime_label string, regime_start date, regime_end date, regime_base_mult double")
    found = audit.value_disagreements(fails(spark, [good, good, bad]), sec, cp, trading_calendar(spark, holidays(spark)), regimes)
    assert {(r.column_name, r.kind, r.upstream, r.recomputed) for r in found.collect()} == {
        ("sector", "differing", "Energy", "Sector 0"), ("counterparty_type", "only_recomputed", None, "Hedge Fund"),
        ("fail_rate_pct", "differing", "0.2", "0.1"), ("is_post_t1", "differing", "1", "0"), ("counterparty_size", "only_upstream", "mid", None)}
    counts = {r.column_name: tuple(r[1:]) for r in audit.audit_summary(found, 3).collect()}
    assert counts["sector"] == (2, 1, 0, 0) and counts["counterparty_size"] == (2, 0, 1, 0) and counts["fail_value_usd"] == (3, 0, 0, 0)


def run_of(ticker, party, *days, **more):
    return [dict(ticker=ticker, counterparty_id=party, settlement_date=D(2024, 6, d), **more) for d in days]


def test_buy_in_costs_worked_by_hand(spark):
    """From Monday 3 June a short sale is due three trading days after the first fail. All prices are made up."""
    raw = fails(spark, [
        *run_of("A", "P", 3, price_usd=10.0), *run_of("A", "P", 4, 5), *run_of("A", "P", 6, quantity_failed=5, received_at=T(2024, 6, 7)),
        *run_of("A", "P", 6, quantity_failed=900), *run_of("A", "P", 7, quantity_failed=1), *run_of("A", "Q", 4, 5, 6), *run_of("B", "P", 4, 5, 6, 7)])
    feed = spark.createDataFrame([("A", D(2024, 6, 4), 11.0), ("A", D(2024, 6, 5), 12.505), ("A", D(2024, 6, 5), 12.0), ("A", D(2024, 6, 6), None),
                                  ("A", D(2024, 6, 6), 0.0), ("A", D(2024, 6, 7), 99.0), ("b", D(2024, 6, 5), 5.0)], "ticker string, settlement_date date, price_usd double")
    got = sorted(map(tuple, close_out.close_out_costs(raw, holidays(spark), feed).collect()))
    assert got == [("A", "P", D(2024, 6, 3), D(2024, 6, 6), 5, 10.0, 12.505, D(2024, 6, 5), 12.53),
                   ("B", "P", D(2024, 6, 4), D(2024, 6, 7), 1000, 10.0, None, None, None)]


def test_resolution_curve_worked_by_hand(spark):
    """Runs of 1, 2 and 2 days, one of the latter open; a run from the first day of the data may be older and does not count."""
    raw = fails(spark, run_of("X", "old", 3, 4, 5) + run_of("A", "P", 4) + run_of("B", "P", 4, 5) + run_of("A", "P", 6, 7) + run_of("A", "?", 4, 5, 6))
    curve = close_out.fail_resolution_curve(raw, holidays(spark), counterparties(spark, ["P", "old"]))
    got = {(r[0], r[2]): (r[1], r.at_risk, r.delivered, pytest.approx(r.still_open_pct)) for r in curve.collect()}
    assert got == {("Hedge Fund", 1): (1, 3, 1, 200 / 3), ("Hedge Fund", 2): (1, 2, 1, 100 / 3),
                   (None, 1): (1, 1, 0, 100.0), (None, 2): (1, 1, 0, 100.0), (None, 3): (1, 1, 1, 0.0)}


def test_fail_chains_worked_by_hand(spark):
    """Over five trading days L fails A on three; F starts twice, once on the day after L. Repeats change nothing."""
    raw = fails(spark, run_of("A", "L", 3, 5, 6) + run_of("A", "F", 4, 4, 7) + run_of("B", "F", 3, 6) + run_of("B", "L", 7))
    got = {(r.leader_id, r.follower_id): tuple(r[2:]) for r in close_out.fail_chains(raw, holidays(spark)).collect()}
    # F's new fails: A on 4 and 7, B on 6. L's: A on 5 (F failed the day before), B on 7 (F too).
    assert got == {("L", "F"): (3, 2, 1, pytest.approx(2 * 3 / 5 + 1 / 5), pytest.approx(2 / 1.4)),
                   ("F", "L"): (2, 2, 2, pytest.approx(2 / 5 + 2 / 5), pytest.approx(2 / 0.8))}


def test_run_reports_without_rows(spark):
    none = fails(spark, [{}]).limit(0)
    feed = spark.createDataFrame([], "ticker string, settlement_date date, price_usd double")
    for got in (close_out.close_out_costs(none, holidays(spark), feed), close_out.fail_chains(none, holidays(spark)),
                close_out.fail_resolution_curve(none, holidays(spark), counterparties(spark, [])), liquidity.liquidity_buffer(none, holidays(spark))):
        assert got.collect() == []


def test_liquidity_buffer_worked_by_hand(spark):
    """Three days of history and the second-largest need. Friday 7 June is a holiday; its fail and Saturday's fall on Monday."""
    raw = fails(spark, [
        *run_of("A", "P", 3, fail_value_usd=10.0), *run_of("A", "P", 4, fail_value_usd=99.0), *run_of("A", "P", 4, fail_value_usd=30.0, received_at=T(2024, 7, 1)),
        *run_of("A", "Q", 5, fail_value_usd=20.005), *run_of("A", "P", 7, 8, fail_value_usd=25.0), *run_of("B", "P", 10, fail_value_usd=None)])
    got = {(r.counterparty_id, r.trading_date.day): tuple(r[3:]) for r in liquidity.liquidity_buffer(raw, holidays(spark, D(2024, 6, 7)), 3, 2).collect()}
    assert got == {(None, 6): (0.0, 20.01, 0.0), (None, 10): (50.0, 20.01, 29.99), (None, 11): (None, 20.01, None),
                   ("P", 6): (0.0, 10.0, 0.0), ("P", 10): (50.0, 0.0, 50.0), ("P", 11): (None, 0.0, None),
                   ("Q", 6): (0.0, 0.0, 0.0), ("Q", 10): (0.0, 0.0, 0.0), ("Q", 11): (None, 0.0, None)}


def test_more_records_mean_more_tasks_for_fail_days(spark, monkeypatch):
    raw = fails(spark, [dict(ticker=f"T{i}", quantity_failed=q) for i in range(30) for q in (5, 7)])
    holidays = spark.createDataFrame([], HOLIDAYS_SCHEMA)
    monkeypatch.setattr(close_out, "RECORDS_PER_TASK", 3)
    days = close_out.fail_days(clean_rows(raw), holidays).rows
    assert days.rdd.getNumPartitions() == 20
    assert sorted((r.ticker, r.latest.quantity_failed) for r in days.collect()) == sorted((f"T{i}", 7) for i in range(30))
