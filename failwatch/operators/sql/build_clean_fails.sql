-- Clean fact: valid rows plus SLO status, severity and calendar parts.
SELECT settlement_date, ticker, sector, market_cap_tier, asset_class, counterparty_id, counterparty_type,
       counterparty_size, quantity_failed, price_usd, fail_value_usd, daily_volume_shares, fail_rate_pct,
       days_failed_consecutive, settlement_lag_days, slo_breach, threshold_flag, fail_reason, regime_base_mult,
       is_post_t1,
       CASE WHEN settlement_lag_days <= 1 THEN 'Green' WHEN settlement_lag_days <= 3 THEN 'Yellow' ELSE 'Red' END AS slo_status,
       CASE WHEN fail_value_usd >= 10000000 THEN 'Critical' WHEN fail_value_usd >= 1000000 THEN 'High'
            WHEN fail_value_usd >= 100000 THEN 'Medium' ELSE 'Low' END AS fail_severity,
       CAST(date_trunc('week', settlement_date) AS DATE) AS week_start,
       CAST(date_trunc('month', settlement_date) AS DATE) AS month_start,
       CAST(year(settlement_date) AS INTEGER) AS year,
       CAST(quarter(settlement_date) AS INTEGER) AS quarter
FROM (SELECT * FROM fail_records WHERE quantity_failed > 0 AND price_usd > 0 AND settlement_lag_days BETWEEN 1 AND 10)
