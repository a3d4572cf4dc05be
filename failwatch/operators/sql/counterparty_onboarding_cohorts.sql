-- Fail and breach figures of counterparties grouped by onboarding year.
SELECT CAST(year(p.onboarded_on) AS INTEGER) AS onboarding_year, count(DISTINCT c.counterparty_id) AS counterparties,
       count(*) AS fail_records, round(sum(c.fail_value_usd) / 1e6, 2) AS fail_value_M,
       round(avg(c.fail_rate_pct), 4) AS avg_fail_rate,
       round(CAST(100.0 AS DOUBLE) * sum(c.slo_breach) / count(*), 2) AS slo_breach_pct
FROM (SELECT * FROM fail_records WHERE quantity_failed > 0 AND price_usd > 0 AND settlement_lag_days BETWEEN 1 AND 10) c
LEFT JOIN counterparties p ON p.counterparty_id = c.counterparty_id
GROUP BY 1
