-- Daily mean fail rate per counterparty; days without rows are absent.
SELECT counterparty_id, settlement_date, avg(fail_rate_pct) AS value, count(fail_rate_pct) AS points
FROM (SELECT * FROM fail_records WHERE quantity_failed > 0 AND price_usd > 0 AND settlement_lag_days BETWEEN 1 AND 10) c
GROUP BY counterparty_id, settlement_date
