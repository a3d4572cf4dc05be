-- Subtotals reason > sector > counterparty type, with a grand total.
SELECT coalesce(fail_reason, 'ALL REASONS') AS fail_reason, coalesce(sector, 'ALL SECTORS') AS sector,
       coalesce(counterparty_type, 'ALL COUNTERPARTIES') AS counterparty_type, count(*) AS records,
       round(sum(fail_value_usd) / 1e6, 2) AS fail_value_M, round(100 * avg(slo_breach), 2) AS slo_breach_pct,
       CAST(grouping(fail_reason, sector, counterparty_type) AS INTEGER) AS grouping_level
FROM (SELECT * FROM fail_records WHERE quantity_failed > 0 AND price_usd > 0 AND settlement_lag_days BETWEEN 1 AND 10) c
GROUP BY GROUPING SETS ((fail_reason, sector, counterparty_type), (fail_reason, sector), (fail_reason), ())
