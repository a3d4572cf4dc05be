-- Efficiency score from inverted percent ranks of lag, rate and breach rate.
WITH g AS (
  SELECT counterparty_id, counterparty_type, round(avg(settlement_lag_days), 3) AS avg_lag,
         round(avg(fail_rate_pct), 4) AS avg_fail_rate, round(100 * avg(slo_breach), 2) AS slo_breach_pct
  FROM (SELECT * FROM fail_records WHERE quantity_failed > 0 AND price_usd > 0 AND settlement_lag_days BETWEEN 1 AND 10) c GROUP BY counterparty_id, counterparty_type),
s AS (
  SELECT *, round(0.35 * (1 - percent_rank() OVER (ORDER BY avg_lag))
                + 0.35 * (1 - percent_rank() OVER (ORDER BY avg_fail_rate))
                + 0.30 * (1 - percent_rank() OVER (ORDER BY slo_breach_pct)), 4) AS efficiency_score
  FROM g)
SELECT *, rank() OVER (ORDER BY efficiency_score DESC) AS efficiency_rank FROM s
