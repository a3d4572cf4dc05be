-- Profile of the raw rows before filtering.
SELECT count(*) AS total_records, count(DISTINCT ticker) AS unique_tickers,
       count(DISTINCT counterparty_id) AS unique_counterparties, count(DISTINCT settlement_date) AS unique_dates,
       count(*) FILTER (WHERE quantity_failed IS NULL) AS null_quantity,
       count(*) FILTER (WHERE price_usd <= 0) AS zero_or_neg_price,
       count(*) FILTER (WHERE settlement_lag_days < 1 OR settlement_lag_days > 10) AS invalid_lag,
       min(settlement_date) AS earliest_date, max(settlement_date) AS latest_date
FROM fail_records
