-- Trading days without any fail row.
WITH days AS (SELECT CAST(d AS DATE) AS trading_date FROM range(TIMESTAMP '2024-01-02', TIMESTAMP '2025-07-01', INTERVAL 1 DAY) t(d) WHERE isodow(d) <= 5 AND CAST(d AS DATE) NOT IN (SELECT holiday_date FROM market_holidays WHERE holiday_date IS NOT NULL))
SELECT trading_date AS missing_date FROM days
WHERE trading_date NOT IN (SELECT settlement_date FROM fail_records WHERE settlement_date IS NOT NULL)
