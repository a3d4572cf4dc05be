-- Threshold securities that also failed 0.5% of shares outstanding each day.
WITH days AS (SELECT CAST(d AS DATE) AS trading_date FROM range(TIMESTAMP '2024-01-02', TIMESTAMP '2025-07-01', INTERVAL 1 DAY) t(d) WHERE isodow(d) <= 5 AND CAST(d AS DATE) NOT IN (SELECT holiday_date FROM market_holidays WHERE holiday_date IS NOT NULL)),
cal AS (SELECT trading_date, row_number() OVER (ORDER BY trading_date) - 1 AS day_index FROM days),
tot AS (SELECT c.ticker, c.settlement_date, CAST(sum(c.quantity_failed) AS BIGINT) AS total, cal.day_index
        FROM (SELECT * FROM fail_records WHERE quantity_failed > 0 AND price_usd > 0 AND settlement_lag_days BETWEEN 1 AND 10) c JOIN cal ON cal.trading_date = c.settlement_date
        WHERE c.ticker IS NOT NULL GROUP BY c.ticker, c.settlement_date, cal.day_index),
q AS (SELECT t.* , s.shares_outstanding FROM tot t JOIN securities s ON s.ticker = t.ticker WHERE t.total >= 10000 AND s.shares_outstanding IS NOT NULL AND t.total >= 0.005 * s.shares_outstanding),
runs AS (SELECT q.*, (SELECT q.day_index - coalesce(max(c2.day_index), -1) FROM cal c2
                      WHERE c2.day_index <= q.day_index
                        AND NOT EXISTS (SELECT 1 FROM q q2 WHERE q2.ticker = q.ticker AND q2.day_index = c2.day_index)) AS run_length
         FROM q)
SELECT ticker, settlement_date, total AS total_shares_failed, shares_outstanding, CAST(run_length AS INTEGER) AS run_length
FROM runs WHERE run_length >= 5
