-- Keys delivered more than once, with distinct versions and arrival range.
WITH keyed AS (SELECT * FROM fail_records WHERE ticker IS NOT NULL AND counterparty_id IS NOT NULL),
versions AS (SELECT settlement_date, ticker, counterparty_id, count(*) AS v
             FROM (SELECT DISTINCT * FROM keyed) GROUP BY ALL)
SELECT k.settlement_date, k.ticker, k.counterparty_id, count(*) AS total_rows, any_value(v.v) AS distinct_versions,
       min(k.received_at) AS first_received_at, max(k.received_at) AS last_received_at
FROM keyed k JOIN versions v USING (settlement_date, ticker, counterparty_id)
GROUP BY k.settlement_date, k.ticker, k.counterparty_id HAVING count(*) >= 2
