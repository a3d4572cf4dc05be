-- Regime holding each distinct settlement date, and the cutover flag.
SELECT d.settlement_date, r.regime_label, r.regime_base_mult,
       CASE WHEN d.settlement_date >= DATE '2024-05-28' THEN 1 ELSE 0 END AS is_post_t1
FROM (SELECT DISTINCT settlement_date FROM fail_records) d
LEFT JOIN market_regimes r
  ON (r.regime_start IS NULL OR r.regime_start <= d.settlement_date)
 AND (r.regime_end IS NULL OR d.settlement_date < r.regime_end)
