-- Sorted integer codes of the four category columns.
WITH codes AS (
  SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code
  FROM (SELECT 'fail_reason' AS column_name, fail_reason AS value FROM (SELECT * FROM fail_records WHERE quantity_failed > 0 AND price_usd > 0 AND settlement_lag_days BETWEEN 1 AND 10) c1
        UNION SELECT 'counterparty_id', counterparty_id FROM (SELECT * FROM fail_records WHERE quantity_failed > 0 AND price_usd > 0 AND settlement_lag_days BETWEEN 1 AND 10) c2
        UNION SELECT 'sector', sector FROM (SELECT * FROM fail_records WHERE quantity_failed > 0 AND price_usd > 0 AND settlement_lag_days BETWEEN 1 AND 10) c3
        UNION SELECT 'counterparty_type', counterparty_type FROM (SELECT * FROM fail_records WHERE quantity_failed > 0 AND price_usd > 0 AND settlement_lag_days BETWEEN 1 AND 10) c4)
  WHERE value IS NOT NULL)
SELECT column_name, value, code FROM codes
