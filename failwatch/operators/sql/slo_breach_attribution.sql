-- Top 25 (type, reason, sector) segments by breach rate.
WITH g AS (
  SELECT counterparty_type, fail_reason, sector, count(*) AS total_records, CAST(sum(slo_breach) AS BIGINT) AS slo_breaches,
         CAST(100.0 AS DOUBLE) * sum(slo_breach) / count(*) AS rate,
         sum(CASE WHEN slo_breach = 1 THEN fail_value_usd ELSE 0 END) AS bv
  FROM (SELECT * FROM fail_records WHERE quantity_failed > 0 AND price_usd > 0 AND settlement_lag_days BETWEEN 1 AND 10) c GROUP BY counterparty_type, fail_reason, sector HAVING count(*) >= 10)
SELECT counterparty_type, fail_reason, sector, total_records, slo_breaches, round(rate, 2) AS breach_rate_pct,
       round(bv / 1e6, 2) AS breach_value_M,
       CASE WHEN rate >= 20 THEN 'High Risk' WHEN rate >= 10 THEN 'Medium Risk' ELSE 'Low Risk' END AS risk_tier,
       rank() OVER (ORDER BY rate DESC) AS breach_rate_rank
FROM g ORDER BY round(rate, 2) DESC, counterparty_type, fail_reason, sector LIMIT 25
