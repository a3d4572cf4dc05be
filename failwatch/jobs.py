"""Runnable jobs: each reads the input tables of a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the tables as
``<name>.parquet``. Jobs that store tables write them below ``out_dir``, which
defaults to a fresh folder under the session's shared checkpoint root.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from failwatch.operators import (approx, audit, close_out, enrich, explain, feed_reports, forecast, kpis, liquidity, model, quality, reports, revisions,
                                 threshold)
from failwatch.operators.clean import build_clean, clean_rows, rejected_rows
from failwatch.plans.breach_model import run_breach_model
from failwatch.plans.conform import conform_fails
from failwatch.plans.early_warning import run_early_warning
from failwatch.plans.feed_refresh import regulator_feed_refresh as refresh_feed
from failwatch.plans.forecast_run import run_portfolio_forecast
from failwatch.plans.load import load_clean_fails
from failwatch.plans.nightly import nightly_report_refresh as refresh_nightly
from failwatch.schema import FAIL_RECORD_SCHEMA, FEED_SCHEMA
from failwatch.session import scratch_path
from failwatch.sources.feed import parse_feed_archives
from failwatch.sources.sinks import write_table
from failwatch.sources.tables import Tables
from failwatch.streaming.fails import (daily_totals_stream, ingest_clean_stream, kpi_grades_stream,
                                       latest_snapshot, read_clean_table, read_or_none, threshold_alert_stream)
from failwatch.streaming.feed import feed_ingest_stream
from failwatch.streaming.sources import archive_table_stream, fail_record_stream
from failwatch.streaming.upsert import read_current, upsert_stream


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return os.path.join(out_dir, name) if out_dir else scratch_path(spark, name)


def _clean(spark, data_dir) -> DataFrame:
    return build_clean(Tables(spark, data_dir).fails())


def _calendar(spark, data_dir) -> DataFrame:
    return enrich.trading_calendar(spark, Tables(spark, data_dir).holidays())


def _feed(spark, data_dir) -> DataFrame:
    return parse_feed_archives(Tables(spark, data_dir).feed_archives())


# ----------------------------------------------------------- enrichment

def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return _calendar(spark, data_dir)


def assign_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return enrich.assign_regime(t.fails(), t.regimes())


def enrich_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return enrich.enrich_dimensions(t.fails(), t.securities(), t.counterparties())


def derive_fail_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.derive_fail_metrics(Tables(spark, data_dir).fails())


def fail_streaks_ticker_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.fail_streaks(Tables(spark, data_dir).fails(), _calendar(spark, data_dir), reset="ticker")


def fail_streaks_pair_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.fail_streaks(Tables(spark, data_dir).fails(), _calendar(spark, data_dir), reset="pair")


def flag_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.flag_threshold(Tables(spark, data_dir).fails())


def enrich_fail_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    out = enrich.enrich_fail_records(t.fails(), t.securities(), t.counterparties(),
                                     _calendar(spark, data_dir), t.regimes())
    return write_table(out, _out(spark, out_dir, "enriched_fails"))


# ------------------------------------------------------ load and clean

def ingest_fail_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return write_table(Tables(spark, data_dir).fails(), _out(spark, out_dir, "raw_fails"))


def build_clean_fails(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return load_clean_fails(Tables(spark, data_dir).fails(), out_dir or scratch_path(spark, "load")).clean


def rejected_fail_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return write_table(rejected_rows(Tables(spark, data_dir).fails()), _out(spark, out_dir, "rejected_fails"))


def conform_fail_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The trusted current fail table; records without a known security or counterparty go to its quarantine."""
    t = Tables(spark, data_dir)
    return conform_fails(t.fails(), t.securities(), t.counterparties(), out_dir or scratch_path(spark, "conformed")).current


# ------------------------------------------------------------- quality

def quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_audit(Tables(spark, data_dir).fails())


def integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.integrity_checks(clean_rows(Tables(spark, data_dir).fails()))


def slo_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.slo_summary(_clean(spark, data_dir))


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_trading_days(Tables(spark, data_dir).fails(), _calendar(spark, data_dir))


def repeated_fail_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_fail_keys(Tables(spark, data_dir).fails())


def unknown_reference_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.unknown_reference_keys(t.fails(), t.securities(), t.counterparties())


def upstream_value_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every disagreement with the upstream system's derived values, and count them by column."""
    t = Tables(spark, data_dir)
    found = audit.value_disagreements(t.fails(), t.securities(), t.counterparties(), _calendar(spark, data_dir), t.regimes())
    return audit.audit_summary(write_table(found, _out(spark, out_dir, "value_disagreements")), t.fails().count())


def report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.report_revisions(clean_rows(Tables(spark, data_dir).fails()))


# ------------------------------------------------------------- reports

def daily_portfolio_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_portfolio_health(_clean(spark, data_dir))


def counterparty_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.counterparty_risk_ranking(_clean(spark, data_dir))


def counterparty_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.counterparty_monthly_scorecard(_clean(spark, data_dir))


def counterparty_risk_by_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.counterparty_risk_by_regime(_clean(spark, data_dir))


def sector_fail_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sector_fail_analysis(_clean(spark, data_dir))


def threshold_watch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.threshold_watch_list(_clean(spark, data_dir))


def regime_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.regime_comparison(_clean(spark, data_dir))


def counterparty_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.counterparty_efficiency(_clean(spark, data_dir))


def fail_reason_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fail_reason_analysis(_clean(spark, data_dir))


def fail_reason_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fail_reason_rollup(_clean(spark, data_dir))


def fail_reason_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fail_reason_monthly_trend(_clean(spark, data_dir))


def slo_breach_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.slo_breach_attribution(_clean(spark, data_dir))


def sector_fail_trend_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sector_fail_trend_daily(_clean(spark, data_dir))


def sector_fail_trend_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sector_fail_trend_weekly(_clean(spark, data_dir))


def counterparty_adjusted_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.counterparty_adjusted_breaches(clean_rows(Tables(spark, data_dir).fails()))


# ---------------------------------------------------------------- KPIs

def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.headline_kpis(_clean(spark, data_dir))


def anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.anomaly_days(daily_portfolio_health(spark, data_dir))


def slo_shortfall_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.slo_shortfall_days(daily_portfolio_health(spark, data_dir))


def recent_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.recent_trend(daily_portfolio_health(spark, data_dir))


def top_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.top_counterparties(counterparty_risk_ranking(spark, data_dir))


def breach_rate_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.breach_rate_by_reason(_clean(spark, data_dir))


def kpi_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.kpi_alerts(daily_portfolio_health(spark, data_dir))


def anomaly_day_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.anomaly_day_drivers(clean_rows(Tables(spark, data_dir).fails()))


def industry_benchmark_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.industry_benchmark_comparison(clean_rows(Tables(spark, data_dir).fails()))


# ----------------------------------------------------------- thresholds

def threshold_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    return threshold.threshold_securities(_clean(spark, data_dir), _calendar(spark, data_dir))


def threshold_securities_outstanding(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return threshold.threshold_securities_outstanding(_clean(spark, data_dir), _calendar(spark, data_dir),
                                                      t.securities())


def close_out_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return close_out.close_out_deadlines(clean_rows(t.fails()), t.holidays())


def close_out_cost_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Buy-in cost of every fail still undelivered on its close-out date."""
    t = Tables(spark, data_dir)
    return write_table(close_out.close_out_costs(clean_rows(t.fails()), t.holidays(), _feed(spark, data_dir)), _out(spark, out_dir, "buy_in_costs"))


def fail_resolution_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return close_out.fail_resolution_curve(clean_rows(t.fails()), t.holidays(), t.counterparties())


def fail_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return close_out.fail_chains(clean_rows(t.fails()), t.holidays())


def liquidity_buffer_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily liquidity buffers and how far they would have fallen short."""
    t = Tables(spark, data_dir)
    return write_table(liquidity.liquidity_buffer(clean_rows(t.fails()), t.holidays()), _out(spark, out_dir, "liquidity_buffers"))


# ----------------------------------------------------------------- feed

def ingest_regulator_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return write_table(_feed(spark, data_dir), _out(spark, out_dir, "feed"))


def feed_missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_reports.feed_missing_trading_days(_feed(spark, data_dir), _calendar(spark, data_dir))


def feed_daily_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_reports.feed_daily_value(_feed(spark, data_dir))


def feed_threshold_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    return threshold.feed_threshold_securities(_feed(spark, data_dir), _calendar(spark, data_dir))


def feed_vs_internal_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_reports.feed_vs_internal_reconciliation(Tables(spark, data_dir).fails(), _feed(spark, data_dir))


# -------------------------------------------------------- approximations

def daily_fail_rate_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.daily_fail_rate_quantiles_approx(_clean(spark, data_dir))


def approx_distinct_by_counterparty(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_by_counterparty(Tables(spark, data_dir).fails())


# --------------------------------------------------------- breach model

def _features(spark, data_dir) -> DataFrame:
    return model.breach_features(clean_rows(Tables(spark, data_dir).fails()))


def _labelled(spark, data_dir) -> DataFrame:
    """Clean rows with a breach label; the evaluators need no encoded features."""
    return clean_rows(Tables(spark, data_dir).fails()).where(F.col(model.LABEL).isNotNull())


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.encode_labels(clean_rows(Tables(spark, data_dir).fails()))


def breach_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir)


def stratified_split(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each row's test or train mark, and summarise the written table."""
    marked = write_table(model.stratified_split(_features(spark, data_dir)), _out(spark, out_dir, "breach-split"))
    return model.split_summary(marked)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    marked = model.stratified_split(_features(spark, data_dir))
    return model.class_weights(marked.where(F.col("is_test") == 0))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.roc_curve(model.standin_scores(_labelled(spark, data_dir)))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.roc_auc(model.standin_scores(_labelled(spark, data_dir)))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.confusion_matrix(model.predicted_from_scores(model.standin_scores(_labelled(spark, data_dir))))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.classification_report(
        model.predicted_from_scores(model.standin_scores(_labelled(spark, data_dir))))


def _breach_run(spark, data_dir, out_dir, explain_rows):
    return run_breach_model(Tables(spark, data_dir).fails(), out_dir or scratch_path(spark, "breach-model"),
                            explain_rows=explain_rows)


def breach_model_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _breach_run(spark, data_dir, out_dir, True).summary


def train_breach_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The trained model's feature importances and size, one row per feature."""
    run = _breach_run(spark, data_dir, out_dir, False)
    imp = run.model.featureImportances.toArray().tolist()
    rows = [(f, float(v), run.model.getNumTrees) for f, v in zip(model.FEATURES, imp)]
    return spark.createDataFrame(rows, "feature string, importance double, trees int")


def score_breach(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _breach_run(spark, data_dir, out_dir, False).scored


def shap_values(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _breach_run(spark, data_dir, out_dir, True).shap


def shap_importance(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _breach_run(spark, data_dir, out_dir, True).importance


def breach_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.feature_drift(model.breach_features(clean_rows(Tables(spark, data_dir).fails()), keys=["settlement_date"]))


def recall_first_cutoff(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Alert cut-offs for the breach model by the share of breaches that they must catch."""
    return model.recall_cutoffs(score_breach(spark, data_dir, out_dir), score="probability")


def breach_explanation_by_trade(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Breach probability of every held-out fail record and what each feature adds to it."""
    out_dir = out_dir or scratch_path(spark, "breach-explanations")
    run = _breach_run(spark, data_dir, out_dir, False)
    return write_table(explain.explain_trades(run.model, run.marked.where(F.col("is_test") == 1)), os.path.join(out_dir, "explanations"))


def breach_early_warning_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Learn from past months and flag the newest month's fails that are likely to breach their SLO."""
    return run_early_warning(Tables(spark, data_dir).fails(), out_dir or scratch_path(spark, "early-warning"))


# ------------------------------------------------------------ forecasting

def fail_rate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.fail_rate_series(clean_rows(Tables(spark, data_dir).fails()), ["counterparty_id"])


def forecast_fail_rate_by_counterparty(spark: SparkSession, data_dir: str) -> DataFrame:
    series = forecast.fail_rate_series(clean_rows(Tables(spark, data_dir).fails()), ["counterparty_id"])
    return forecast.forecasts(forecast.fit_series(series, ["counterparty_id"]), ["counterparty_id"])


def forecast_fail_rate_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = clean_rows(Tables(spark, data_dir).fails()).where(F.col("ticker").isNotNull())
    series = forecast.fail_rate_series(rows, ["ticker"])
    return forecast.forecasts(forecast.fit_series(series, ["ticker"]), ["ticker"])


def _forecast_run(spark, data_dir, out_dir):
    return run_portfolio_forecast(clean_rows(Tables(spark, data_dir).fails()),
                                  out_dir or scratch_path(spark, "forecast"))


def fail_rate_forecast_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _forecast_run(spark, data_dir, out_dir).forecast


def forecast_mape(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _forecast_run(spark, data_dir, out_dir).mape


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The portfolio forecast refitted at past month ends and compared with what happened."""
    return forecast.backtest(forecast.portfolio_series(clean_rows(Tables(spark, data_dir).fails())))


# -------------------------------------------------------------- streaming

def _stream_dirs(spark, out_dir, name):
    base = out_dir or scratch_path(spark, name)
    return os.path.join(base, "out"), os.path.join(base, "checkpoint")


def _empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


def stream_fail_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    table, ckpt = _stream_dirs(spark, out_dir, "stream-fail-ingest")
    ingest_clean_stream(fail_record_stream(spark, data_dir, "fail_records.parquet"), table, ckpt).awaitTermination()
    if read_or_none(spark, table) is None:
        return _empty(spark, FAIL_RECORD_SCHEMA)
    return read_clean_table(spark, table)


def stream_daily_health(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    folder, ckpt = _stream_dirs(spark, out_dir, "stream-daily-health")
    daily_totals_stream(fail_record_stream(spark, data_dir, "fail_records.parquet"), folder, ckpt).awaitTermination()
    out = latest_snapshot(spark, folder)
    return out if out is not None else _empty(
        spark, "settlement_date date, total_fail_records bigint, total_shares_failed bigint, "
               "total_fail_value double, slo_breaches bigint, critical_fails bigint")


def stream_kpi_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    folder, ckpt = _stream_dirs(spark, out_dir, "stream-kpi-alerts")
    changes = folder + "-changes"
    kpi_grades_stream(fail_record_stream(spark, data_dir, "fail_records.parquet"), folder, changes,
                      ckpt).awaitTermination()
    out = latest_snapshot(spark, folder)
    return out if out is not None else _empty(
        spark, "settlement_date date, regime_base_mult double, kpi string, value double, status string, "
               "benchmark_gap double")


def stream_threshold_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    folder, ckpt = _stream_dirs(spark, out_dir, "stream-threshold-alerts")
    threshold_alert_stream(fail_record_stream(spark, data_dir, "fail_records.parquet"),
                           _calendar(spark, data_dir), folder, ckpt).awaitTermination()
    out = read_or_none(spark, folder)
    return out if out is not None else _empty(
        spark, "ticker string, first_threshold_date date, total_shares_failed bigint")


def stream_feed_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    table, ckpt = _stream_dirs(spark, out_dir, "stream-feed-ingest")
    feed_ingest_stream(archive_table_stream(spark, data_dir, "feed_archives.parquet"), table, ckpt).awaitTermination()
    out = read_or_none(spark, table)
    return out if out is not None else _empty(spark, FEED_SCHEMA)


# ---------------------------------------------------------- end-to-end runs

def nightly_report_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return refresh_nightly(Tables(spark, data_dir).fails(), out_dir or scratch_path(spark, "nightly"))


def regulator_feed_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return refresh_feed(Tables(spark, data_dir).feed_archives(), _calendar(spark, data_dir),
                        out_dir or scratch_path(spark, "feed-refresh"))


def incremental_fail_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    base = out_dir or scratch_path(spark, "upsert")
    table = os.path.join(base, "current")
    upsert_stream(fail_record_stream(spark, data_dir, "fail_records.parquet"), table,
                  os.path.join(base, "quarantine"), os.path.join(base, "checkpoint")).awaitTermination()
    if read_or_none(spark, table) is None:
        return _empty(spark, FAIL_RECORD_SCHEMA)
    return read_current(spark, table)


# ------------------------------------------------------------- added views

def counterparty_streak_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    streaks = enrich.fail_streaks(Tables(spark, data_dir).fails(), _calendar(spark, data_dir), reset="pair")
    return reports.counterparty_streak_summary(streaks)


def feed_coverage_by_security(spark: SparkSession, data_dir: str) -> DataFrame:
    reconciled = feed_reports.feed_vs_internal_reconciliation(Tables(spark, data_dir).fails(), _feed(spark, data_dir))
    return feed_reports.feed_coverage_by_security(reconciled)


def threshold_watch_list_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.threshold_watch_list(_clean(spark, data_dir), by=["month_start"])


def breach_rate_by_counterparty_type_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.breach_rate_by_counterparty_type_trend(_clean(spark, data_dir))


def counterparty_breach_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.counterparty_breach_drivers(_clean(spark, data_dir))


def counterparty_onboarding_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.counterparty_onboarding_cohorts(_clean(spark, data_dir), Tables(spark, data_dir).counterparties())
