-- Recomputed value, rate and breach flag per fail row.
SELECT settlement_date, ticker, counterparty_id, received_at,
       round(quantity_failed * price_usd, 2) AS fail_value_usd,
       CASE WHEN daily_volume_shares IS NULL THEN NULL
            ELSE round(CAST(100.0 AS DOUBLE) * quantity_failed / greatest(daily_volume_shares, 1), 4) END AS fail_rate_pct,
       CASE WHEN settlement_lag_days IS NULL THEN NULL WHEN settlement_lag_days >= 4 THEN 1 ELSE 0 END AS slo_breach
FROM fail_records
