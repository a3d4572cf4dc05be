-- The twelve features and the breach label.
WITH codes AS (
  SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code
  FROM (SELECT 'fail_reason' AS column_name, fail_reason AS value FROM (SELECT * FROM fail_records WHERE quantity_failed > 0 AND price_usd > 0 AND settlement_lag_days BETWEEN 1 AND 10) c1
        UNION SELECT 'counterparty_id', counterparty_id FROM (SELECT * FROM fail_records WHERE quantity_failed > 0 AND price_usd > 0 AND settlement_lag_days BETWEEN 1 AND 10) c2
        UNION SELECT 'sector', sector FROM (SELECT * FROM fail_records WHERE quantity_failed > 0 AND price_usd > 0 AND settlement_lag_days BETWEEN 1 AND 10) c3
        UNION SELECT 'counterparty_type', counterparty_type FROM (SELECT * FROM fail_records WHERE quantity_failed > 0 AND price_usd > 0 AND settlement_lag_days BETWEEN 1 AND 10) c4)
  WHERE value IS NOT NULL),
features AS (
  SELECT c.fail_rate_pct,
         CASE WHEN 1 + c.fail_value_usd > 0 THEN ln(1 + c.fail_value_usd) END AS log_fail_value,
         ln(1 + c.quantity_failed) AS log_quantity, c.days_failed_consecutive, c.price_usd,
         r.code AS fail_reason_enc, p.code AS counterparty_enc, t.code AS cp_type_enc, s.code AS sector_enc,
         CASE WHEN c.market_cap_tier = 'large' THEN 1 ELSE 0 END AS is_large_cap, c.is_post_t1, c.regime_base_mult,
         c.slo_breach
  FROM (SELECT * FROM fail_records WHERE quantity_failed > 0 AND price_usd > 0 AND settlement_lag_days BETWEEN 1 AND 10) c
  LEFT JOIN codes r ON r.column_name = 'fail_reason' AND r.value = c.fail_reason
  LEFT JOIN codes p ON p.column_name = 'counterparty_id' AND p.value = c.counterparty_id
  LEFT JOIN codes t ON t.column_name = 'counterparty_type' AND t.value = c.counterparty_type
  LEFT JOIN codes s ON s.column_name = 'sector' AND s.value = c.sector
  WHERE c.slo_breach IS NOT NULL)
SELECT * FROM features
