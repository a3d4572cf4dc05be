-- Monthly value per reason with change, running total and rank in the month.
WITH g AS (
  SELECT CAST(date_trunc('month', settlement_date) AS DATE) AS month_start, fail_reason, count(*) AS occurrences,
         round(sum(fail_value_usd) / 1e6, 2) AS fail_value_M, round(avg(settlement_lag_days), 2) AS avg_lag
  FROM (SELECT * FROM fail_records WHERE quantity_failed > 0 AND price_usd > 0 AND settlement_lag_days BETWEEN 1 AND 10) c GROUP BY ALL)
SELECT month_start, fail_reason, occurrences, fail_value_M, avg_lag,
       round(fail_value_M - lag(fail_value_M) OVER (PARTITION BY fail_reason ORDER BY month_start), 2) AS mom_change_M,
       sum(fail_value_M) OVER (PARTITION BY fail_reason ORDER BY month_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_fail_value_M,
       rank() OVER (PARTITION BY month_start ORDER BY fail_value_M DESC) AS monthly_rank
FROM g
