-- For each fail key: the counterparty's fail days since the ticker's last day without fails.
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
