-- Top three fail reasons and securities by SLO breaches per counterparty, with shares and ranks.
WITH b AS (SELECT * FROM fail_records WHERE quantity_failed > 0 AND price_usd > 0
             AND settlement_lag_days BETWEEN 1 AND 10 AND slo_breach = 1),
d AS (SELECT counterparty_id, 'fail_reason' AS driver_type, fail_reason AS driver, count(*) AS breaches
      FROM b GROUP BY counterparty_id, fail_reason
      UNION ALL
      SELECT counterparty_id, 'ticker', ticker, count(*) FROM b GROUP BY counterparty_id, ticker),
t AS (SELECT counterparty_id, count(*) AS total FROM b GROUP BY counterparty_id),
r AS (SELECT d.*, rank() OVER (PARTITION BY counterparty_id, driver_type ORDER BY breaches DESC) AS driver_rank FROM d)
SELECT r.counterparty_id, r.driver_type, r.driver, r.breaches,
       CAST(100.0 AS DOUBLE) * r.breaches / t.total AS share_of_breaches_pct, CAST(r.driver_rank AS INTEGER) AS driver_rank
FROM r JOIN t ON t.counterparty_id IS NOT DISTINCT FROM r.counterparty_id
WHERE r.driver_rank <= 3
