-- Daily counts, value and mean rate per sector and asset class.
SELECT settlement_date, sector, asset_class, count(*) AS fail_records, CAST(sum(quantity_failed) AS BIGINT) AS total_shares_failed,
       sum(fail_value_usd) AS fail_value, avg(fail_rate_pct) AS avg_fail_rate_pct
FROM (SELECT * FROM fail_records WHERE quantity_failed > 0 AND price_usd > 0 AND settlement_lag_days BETWEEN 1 AND 10) c GROUP BY settlement_date, sector, asset_class
