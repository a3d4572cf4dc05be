-- Rows, share and value per SLO status.
WITH c AS (SELECT *, CASE WHEN settlement_lag_days <= 1 THEN 'Green' WHEN settlement_lag_days <= 3 THEN 'Yellow'
                          ELSE 'Red' END AS slo_status FROM (SELECT * FROM fail_records WHERE quantity_failed > 0 AND price_usd > 0 AND settlement_lag_days BETWEEN 1 AND 10) x)
SELECT slo_status, count(*) AS records,
       round(CAST(100.0 AS DOUBLE) * count(*) / sum(count(*)) OVER (), 2) AS pct_of_total,
       round(sum(fail_value_usd) / 1e9, 2) AS fail_value_billions
FROM c GROUP BY slo_status
