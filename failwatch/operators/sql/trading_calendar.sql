-- Weekdays of the reporting span less holidays, numbered from 0.
WITH days AS (SELECT CAST(d AS DATE) AS trading_date FROM range(TIMESTAMP '2024-01-02', TIMESTAMP '2025-07-01', INTERVAL 1 DAY) t(d) WHERE isodow(d) <= 5 AND CAST(d AS DATE) NOT IN (SELECT holiday_date FROM market_holidays WHERE holiday_date IS NOT NULL))
SELECT trading_date, CAST(row_number() OVER (ORDER BY trading_date) - 1 AS INTEGER) AS day_index FROM days
