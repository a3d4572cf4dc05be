-- One row of headline figures.
SELECT count(*) AS total_records, min(settlement_date) AS earliest_date, max(settlement_date) AS latest_date,
       count(DISTINCT ticker) AS unique_tickers, count(DISTINCT counterparty_id) AS unique_counterparties,
       sum(fail_value_usd) / 1e9 AS fail_value_billions, CAST(sum(threshold_flag) AS BIGINT) AS threshold_flags,
       CAST(sum(slo_breach) AS BIGINT) AS slo_breaches,
       CAST(100.0 AS DOUBLE) * sum(slo_breach) / count(*) AS slo_breach_pct,
       avg(fail_rate_pct) AS avg_fail_rate_pct,
       avg(fail_rate_pct) FILTER (WHERE is_post_t1 = 0) AS avg_fail_rate_pre_t1,
       avg(fail_rate_pct) FILTER (WHERE is_post_t1 = 1) AS avg_fail_rate_post_t1,
       CAST(100.0 AS DOUBLE) * count(*) FILTER (WHERE is_post_t1 = 1) / count(*) AS post_t1_share_pct
FROM (SELECT * FROM fail_records WHERE quantity_failed > 0 AND price_usd > 0 AND settlement_lag_days BETWEEN 1 AND 10) c
