-- Per counterparty: securities failed, longest run, persistent runs and runs open on the last fail day.
WITH days AS (SELECT CAST(d AS DATE) AS trading_date FROM range(TIMESTAMP '2024-01-02', TIMESTAMP '2025-07-01', INTERVAL 1 DAY) t(d) WHERE isodow(d) <= 5 AND CAST(d AS DATE) NOT IN (SELECT holiday_date FROM market_holidays WHERE holiday_date IS NOT NULL)),
cal AS (SELECT trading_date, row_number() OVER (ORDER BY trading_date) - 1 AS day_index FROM days),
keys AS (SELECT DISTINCT f.settlement_date, f.ticker, f.counterparty_id, c.day_index
         FROM fail_records f JOIN cal c ON c.trading_date = f.settlement_date
         WHERE f.ticker IS NOT NULL AND f.counterparty_id IS NOT NULL),
pairs AS (SELECT DISTINCT ticker, counterparty_id FROM keys),
gaps AS (SELECT p.ticker, p.counterparty_id, c.day_index FROM pairs p CROSS JOIN cal c
         WHERE NOT EXISTS (SELECT 1 FROM keys k WHERE k.ticker = p.ticker AND k.counterparty_id = p.counterparty_id
                           AND k.day_index = c.day_index)),
streaks AS (
  SELECT k.settlement_date, k.ticker, k.counterparty_id,
         k.day_index - coalesce((SELECT max(g.day_index) FROM gaps g WHERE g.ticker = k.ticker
             AND g.counterparty_id = k.counterparty_id AND g.day_index < k.day_index), -1) AS streak
  FROM keys k),
last AS (SELECT max(settlement_date) AS d FROM streaks)
SELECT counterparty_id, count(DISTINCT ticker) AS securities_failed, CAST(max(streak) AS INTEGER) AS longest_streak,
       count(DISTINCT CASE WHEN streak >= 5 THEN ticker END) AS securities_persistent,
       count(*) FILTER (WHERE settlement_date = last.d) AS open_streaks,
       CAST(max(CASE WHEN settlement_date = last.d THEN streak END) AS INTEGER) AS longest_open_streak
FROM streaks, last GROUP BY counterparty_id
