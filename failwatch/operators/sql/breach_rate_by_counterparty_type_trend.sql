-- Monthly SLO breach rate per counterparty type, with the month's post-cutover share.
SELECT CAST(date_trunc('month', settlement_date) AS DATE) AS month_start, counterparty_type, count(*) AS records,
       CAST(sum(slo_breach) AS BIGINT) AS slo_breaches,
       CAST(100.0 AS DOUBLE) * sum(slo_breach) / count(*) AS breach_pct,
       CAST(100.0 AS DOUBLE) * count(*) FILTER (WHERE is_post_t1 = 1) / count(*) AS post_t1_share_pct
FROM (SELECT * FROM fail_records WHERE quantity_failed > 0 AND price_usd > 0 AND settlement_lag_days BETWEEN 1 AND 10) c GROUP BY ALL
