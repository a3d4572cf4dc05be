-- The counterparty risk ranking within each settlement month.
WITH agg AS (
  SELECT month_start, counterparty_id, counterparty_type, counterparty_size, count(*) AS total_fail_events,
         count(DISTINCT ticker) AS tickers_affected, count(DISTINCT settlement_date) AS active_fail_days,
         CAST(sum(quantity_failed) AS BIGINT) AS total_shares_failed,
         round(sum(fail_value_usd) / 1e6, 2) AS fail_value_millions, round(avg(fail_rate_pct), 4) AS avg_fail_rate_pct,
         round(avg(settlement_lag_days), 2) AS avg_settlement_lag, CAST(sum(slo_breach) AS BIGINT) AS slo_breaches,
         round(CAST(100.0 AS DOUBLE) * sum(slo_breach) / count(*), 2) AS slo_breach_rate_pct,
         max(days_failed_consecutive) AS max_consecutive_fails,
         count(*) FILTER (WHERE fail_value_usd >= 10000000) AS critical_fail_events
  FROM (SELECT *, CAST(date_trunc('month', settlement_date) AS DATE) AS month_start FROM (SELECT * FROM fail_records WHERE quantity_failed > 0 AND price_usd > 0 AND settlement_lag_days BETWEEN 1 AND 10) c0) c
  GROUP BY ALL),
ranked AS (
  SELECT *,
    rank() OVER (PARTITION BY month_start ORDER BY fail_value_millions DESC) AS rank_by_value,
    rank() OVER (PARTITION BY month_start ORDER BY slo_breach_rate_pct DESC) AS rank_by_slo_breach,
    rank() OVER (PARTITION BY month_start ORDER BY avg_fail_rate_pct DESC) AS rank_by_fail_rate,
    ntile(4) OVER (PARTITION BY month_start ORDER BY fail_value_millions DESC, counterparty_id, counterparty_type, counterparty_size) AS risk_quartile,
    round(100 * percent_rank() OVER (PARTITION BY month_start ORDER BY fail_value_millions), 1) AS risk_percentile,
    round(0.4 * percent_rank() OVER (PARTITION BY month_start ORDER BY fail_value_millions)
        + 0.4 * percent_rank() OVER (PARTITION BY month_start ORDER BY slo_breach_rate_pct)
        + 0.2 * percent_rank() OVER (PARTITION BY month_start ORDER BY avg_fail_rate_pct), 4) AS composite_risk_score
  FROM agg)
SELECT month_start, counterparty_id, counterparty_type, counterparty_size, total_fail_events, fail_value_millions,
       slo_breach_rate_pct, avg_fail_rate_pct, rank_by_value, risk_quartile, composite_risk_score
FROM ranked
