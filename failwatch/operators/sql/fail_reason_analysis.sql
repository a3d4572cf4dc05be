-- Root causes per counterparty type.
SELECT fail_reason, counterparty_type, count(*) AS occurrences, round(sum(fail_value_usd) / 1e6, 2) AS fail_value_M,
       round(avg(fail_rate_pct), 4) AS avg_fail_rate, round(avg(settlement_lag_days), 2) AS avg_lag_days,
       round(CAST(100.0 AS DOUBLE) * sum(slo_breach) / count(*), 2) AS slo_breach_pct,
       count(DISTINCT ticker) AS tickers_affected, count(DISTINCT counterparty_id) AS counterparties_involved,
       rank() OVER (PARTITION BY counterparty_type ORDER BY sum(fail_value_usd) DESC) AS rank_within_cp_type,
       round(CAST(100.0 AS DOUBLE) * sum(fail_value_usd) / sum(sum(fail_value_usd)) OVER (PARTITION BY counterparty_type), 2) AS pct_of_cp_type_fails
FROM (SELECT * FROM fail_records WHERE quantity_failed > 0 AND price_usd > 0 AND settlement_lag_days BETWEEN 1 AND 10) c GROUP BY fail_reason, counterparty_type
