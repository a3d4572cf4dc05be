-- Three defect counts over the clean rows.
SELECT 'Records with missing ticker' AS check_name, count(*) FILTER (WHERE ticker IS NULL) AS failures FROM (SELECT * FROM fail_records WHERE quantity_failed > 0 AND price_usd > 0 AND settlement_lag_days BETWEEN 1 AND 10) c1
UNION ALL
SELECT 'Records with missing counterparty', count(*) FILTER (WHERE counterparty_id IS NULL) FROM (SELECT * FROM fail_records WHERE quantity_failed > 0 AND price_usd > 0 AND settlement_lag_days BETWEEN 1 AND 10) c2
UNION ALL
SELECT 'Records with zero fail value', count(*) FILTER (WHERE fail_value_usd <= 0) FROM (SELECT * FROM fail_records WHERE quantity_failed > 0 AND price_usd > 0 AND settlement_lag_days BETWEEN 1 AND 10) c3
