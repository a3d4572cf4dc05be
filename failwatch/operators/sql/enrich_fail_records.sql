-- Every fail row with its derived columns recomputed from base fields and dimensions.
WITH streaks AS (
  WITH days AS (SELECT CAST(d AS DATE) AS trading_date FROM range(TIMESTAMP '2024-01-02', TIMESTAMP '2025-07-01', INTERVAL 1 DAY) t(d) WHERE isodow(d) <= 5 AND CAST(d AS DATE) NOT IN (SELECT holiday_date FROM market_holidays WHERE holiday_date IS NOT NULL)),
cal AS (SELECT trading_date, row_number() OVER (ORDER BY trading_date) - 1 AS day_index FROM days),
keys AS (SELECT DISTINCT f.settlement_date, f.ticker, f.counterparty_id, c.day_index
         FROM fail_records f JOIN cal c ON c.trading_date = f.settlement_date
         WHERE f.ticker IS NOT NULL AND f.counterparty_id IS NOT NULL),
ticker_days AS (SELECT DISTINCT ticker, day_index FROM keys),
breaks AS (SELECT t.ticker, c.day_index FROM (SELECT DISTINCT ticker FROM keys) t CROSS JOIN cal c
           WHERE NOT EXISTS (SELECT 1 FROM ticker_days x WHERE x.ticker = t.ticker AND x.day_index = c.day_index)),
last_break AS (SELECT k.*, coalesce((SELECT max(b.day_index) FROM breaks b
                                     WHERE b.ticker = k.ticker AND b.day_index < k.day_index), -1) AS lb
               FROM keys k)
SELECT l.settlement_date, l.ticker, l.counterparty_id,
       CAST((SELECT count(*) FROM keys k2 WHERE k2.ticker = l.ticker AND k2.counterparty_id = l.counterparty_id
             AND k2.day_index > l.lb AND k2.day_index <= l.day_index) AS INTEGER) AS streak
FROM last_break l
),
regime AS (
  SELECT d.settlement_date, r.regime_base_mult,
         CASE WHEN d.settlement_date >= DATE '2024-05-28' THEN 1 ELSE 0 END AS is_post_t1
  FROM (SELECT DISTINCT settlement_date FROM fail_records) d
  LEFT JOIN market_regimes r
    ON (r.regime_start IS NULL OR r.regime_start <= d.settlement_date)
   AND (r.regime_end IS NULL OR d.settlement_date < r.regime_end))
SELECT f.settlement_date, f.ticker, s.sector, s.market_cap_tier,
       CASE WHEN s.sector IS NULL THEN NULL WHEN s.sector IN ('ETF', 'Bond ETF') THEN s.sector
            ELSE s.sector || ' Equity' END AS asset_class,
       f.counterparty_id, c.counterparty_type, c.counterparty_size, f.quantity_failed, f.price_usd,
       round(f.quantity_failed * f.price_usd, 2) AS fail_value_usd, f.daily_volume_shares,
       CASE WHEN f.daily_volume_shares IS NULL THEN NULL
            ELSE round(CAST(100.0 AS DOUBLE) * f.quantity_failed / greatest(f.daily_volume_shares, 1), 4) END AS fail_rate_pct,
       k.streak AS days_failed_consecutive, f.settlement_lag_days,
       CASE WHEN f.settlement_lag_days IS NULL THEN NULL WHEN f.settlement_lag_days >= 4 THEN 1 ELSE 0 END AS slo_breach,
       CASE WHEN k.streak >= 5 AND f.quantity_failed >= 10000 THEN 1 ELSE 0 END AS threshold_flag,
       f.fail_reason, g.regime_base_mult, g.is_post_t1, f.received_at
FROM fail_records f
LEFT JOIN securities s ON s.ticker = f.ticker
LEFT JOIN counterparties c ON c.counterparty_id = f.counterparty_id
LEFT JOIN regime g ON g.settlement_date = f.settlement_date
LEFT JOIN streaks k ON k.settlement_date = f.settlement_date AND k.ticker = f.ticker AND k.counterparty_id = f.counterparty_id
