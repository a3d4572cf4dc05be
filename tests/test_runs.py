"""End-to-end runs: nightly refresh, feed refresh, incremental upsert and feed parsing."""

import io
import os
import shutil
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from failwatch import jobs
from failwatch.operators import reports
from failwatch.sources.feed import parse_feed_archives
from failwatch.sources.tables import Tables


def test_nightly_refresh_counts_match_each_query_and_rerun_replaces(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="failwatch-nightly-")
    first = {r["table_name"]: r["row_count"] for r in jobs.nightly_report_refresh(spark, odd_dir, out).collect()}
    assert len(first) == 15
    assert first["raw_fails"] == Tables(spark, odd_dir).fails().count()
    for name in ("slo_summary", "daily_portfolio_health", "counterparty_risk_ranking", "fail_reason_rollup",
                 "slo_breach_attribution", "quality_audit", "integrity_checks"):
        assert first[name] == getattr(jobs, name)(spark, odd_dir).count(), name
    second = {r["table_name"]: r["row_count"] for r in jobs.nightly_report_refresh(spark, odd_dir, out).collect()}
    assert second == first
    assert os.path.isdir(os.path.join(out, "csv", "counterparty_risk_ranking"))
    exported = os.path.join(out, "csv", "clean_fails")
    parts = [f for f in os.listdir(exported) if f.startswith("part-")]
    assert parts and all(f.endswith(".csv.gz") for f in parts)
    assert spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(exported).count() == first["clean_fails"]
    assert spark.sql("SELECT count(*) FROM clean_fails").first()[0] == first["clean_fails"]


def test_feed_refresh_counts_and_refusal(spark, sf001):
    out = tempfile.mkdtemp(prefix="failwatch-feed-")
    got = {r["table_name"]: r["row_count"] for r in jobs.regulator_feed_refresh(spark, sf001, out).collect()}
    assert got["feed"] == jobs.ingest_regulator_feed(spark, sf001).count()
    assert got["feed_daily_value"] == jobs.feed_daily_value(spark, sf001).count()
    assert got["feed_threshold_securities"] == jobs.feed_threshold_securities(spark, sf001).count()
    feed = spark.read.parquet(os.path.join(out, "feed"))
    for report in (reports.counterparty_risk_ranking, reports.daily_portfolio_health, reports.regime_comparison,
                   reports.fail_reason_analysis, reports.slo_breach_attribution):
        with pytest.raises(ValueError, match="counterparty_id.*settlement_lag_days"):
            report(feed)


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in members:
            zf.writestr(name, text.encode("latin-1"))
    return buf.getvalue()


def test_feed_parser_reads_every_member_latin1_and_drops_undated_lines(spark):
    # Made-up feed lines for the test, with an accented name, a quote, a missing price and a resend.
    body = ("DATE|CUSIP|SYMBOL|QUANTITY|DESCRIPTION|PRICE\r\n"
            "20240102|000000AA1|AAA|12000|CAFÉ HOLDINGS|10.25\r\n"
            "20240103|000000BB2|BBB|700|EXAMPLE \"B\" SHARES|.\r\n"
            "2024010|000000CC3|CCC|5|TRUNCATED DATE|1.00\r\n"
            "20240231|000000DD4|DDD|5|NO SUCH DAY|1.00\r\n"
            "Trailer record count 2\r\n")
    resend = "DATE|CUSIP|SYMBOL|QUANTITY|DESCRIPTION|PRICE\n20240102|000000AA1|AAA|12000|CAFÉ HOLDINGS|10.25\n"
    archives = spark.createDataFrame(
        [("feed/cnsfails202401a_000.zip", bytearray(_zip([("a.txt", body), ("a_resend.txt", resend)])))],
        "path string, content binary")
    rows = sorted(parse_feed_archives(archives).collect(), key=lambda r: (str(r[0]), r[2]))
    assert len(rows) == 3
    assert rows[0]["cusip"] == "000000AA1" and rows[0]["description"] == "CAFÉ HOLDINGS"
    assert rows[0]["quantity_failed"] == 12000 and rows[0]["price_usd"] == 10.25
    assert rows[2]["description"] == 'EXAMPLE "B" SHARES' and rows[2]["price_usd"] is None


def test_feed_coverage_adds_up_to_the_reconciliation(spark, sf001):
    rec = jobs.feed_vs_internal_reconciliation(spark, sf001)
    cov = jobs.feed_coverage_by_security(spark, sf001)
    both = rec.where(F.col("internal_shares").isNotNull() & F.col("feed_shares").isNotNull())
    want = both.agg(F.sum("internal_shares"), F.sum("feed_shares"), F.count(F.lit(1))).first()
    got = cov.agg(F.sum("internal_shares_matched"), F.sum("feed_shares_matched"), F.sum("days_both")).first()
    assert tuple(got) == tuple(want)
    assert cov.agg(F.sum("days_feed_only")).first()[0] == rec.where("status = 'feed_only'").count()
    assert cov.where("coverage_pct < 0").count() == 0
