-- Value concentration by sector and asset class within each regime.
SELECT sector, asset_class, is_post_t1, count(DISTINCT ticker) AS tickers, count(*) AS fail_records,
       round(sum(fail_value_usd) / 1e6, 2) AS fail_value_M, round(avg(fail_rate_pct), 4) AS avg_fail_rate,
       round(CAST(100.0 AS DOUBLE) * sum(slo_breach) / count(*), 2) AS slo_breach_pct,
       round(CAST(100.0 AS DOUBLE) * sum(fail_value_usd) / sum(sum(fail_value_usd)) OVER (PARTITION BY is_post_t1), 2) AS pct_of_total_fails,
       rank() OVER (PARTITION BY is_post_t1 ORDER BY sum(fail_value_usd) DESC) AS sector_rank
FROM (SELECT * FROM fail_records WHERE quantity_failed > 0 AND price_usd > 0 AND settlement_lag_days BETWEEN 1 AND 10) c GROUP BY sector, asset_class, is_post_t1
