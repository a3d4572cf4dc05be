-- Days whose daily-rate z-score is beyond two in either direction.
WITH daily_agg AS (
  SELECT settlement_date, is_post_t1, regime_base_mult, count(*) AS total_fail_records,
         count(DISTINCT ticker) AS tickers_with_fails, count(DISTINCT counterparty_id) AS counterparties_with_fails,
         CAST(sum(quantity_failed) AS BIGINT) AS total_shares_failed, sum(fail_value_usd) AS total_fail_value,
         avg(fail_rate_pct) AS avg_fail_rate_pct, median(fail_rate_pct) AS median_fail_rate_pct,
         CAST(sum(slo_breach) AS BIGINT) AS slo_breaches, CAST(sum(threshold_flag) AS BIGINT) AS threshold_securities,
         round(CAST(100.0 AS DOUBLE) * count(*) FILTER (WHERE settlement_lag_days <= 3) / count(*), 2) AS slo_compliance_pct,
         count(*) FILTER (WHERE fail_value_usd >= 10000000) AS critical_fails,
         count(*) FILTER (WHERE fail_value_usd >= 1000000 AND fail_value_usd < 10000000) AS high_fails
  FROM (SELECT * FROM fail_records WHERE quantity_failed > 0 AND price_usd > 0 AND settlement_lag_days BETWEEN 1 AND 10) c GROUP BY settlement_date, is_post_t1, regime_base_mult),
daily AS (
  SELECT *,
    round(avg(avg_fail_rate_pct) OVER w7, 4) AS rolling_7d_avg_fail_rate,
    round(avg(slo_compliance_pct) OVER w7, 2) AS rolling_7d_slo_pct,
    round(avg_fail_rate_pct - lag(avg_fail_rate_pct) OVER w, 4) AS fail_rate_dod_change,
    sum(total_fail_value) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd_fail_value,
    round((avg_fail_rate_pct - avg(avg_fail_rate_pct) OVER ()) / nullif(stddev_samp(avg_fail_rate_pct) OVER (), 0), 3) AS fail_rate_zscore
  FROM daily_agg
  WINDOW w AS (ORDER BY settlement_date, regime_base_mult, is_post_t1),
         w7 AS (ORDER BY settlement_date, regime_base_mult, is_post_t1 ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))
SELECT settlement_date, regime_base_mult, avg_fail_rate_pct, fail_rate_zscore FROM daily WHERE abs(fail_rate_zscore) > 2
