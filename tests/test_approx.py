"""Approximate aggregates stay within their stated error of the exact answer."""

import math

from pyspark.sql import functions as F

from failwatch import jobs
from failwatch.operators.clean import clean_rows
from failwatch.sources.tables import Tables


def test_distinct_estimates_within_five_percent(spark, odd_dir):
    got = {r["counterparty_id"]: r for r in jobs.approx_distinct_by_counterparty(spark, odd_dir).collect()}
    exact = (Tables(spark, odd_dir).fails().where(F.col("counterparty_id").isNotNull())
             .groupBy("counterparty_id").agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("ticker").alias("t"),
                                             F.countDistinct("settlement_date").alias("d")).collect())
    assert len(got) == len(exact)
    for e in exact:
        g = got[e["counterparty_id"]]
        assert g["rows"] == e["rows"]
        for est, true in ((g["approx_tickers"], e["t"]), (g["approx_days"], e["d"])):
            assert abs(est - true) <= (1 if true < 20 else 0.05 * true)


def test_quantiles_are_day_values_within_rank_error(spark, odd_dir):
    got = {r["settlement_date"]: r for r in jobs.daily_fail_rate_quantiles_approx(spark, odd_dir).collect()}
    rates = (clean_rows(Tables(spark, odd_dir).fails()).where(F.col("fail_rate_pct").isNotNull())
             .groupBy("settlement_date").agg(F.sort_array(F.collect_list("fail_rate_pct")).alias("v")).collect())
    assert len(got) == len(rates)
    for r in rates:
        values = r["v"]
        n = len(values)
        g = got[r["settlement_date"]]
        assert g["rows"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == g[col]]
            assert ranks, f"{col} is not a value of the day"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1
