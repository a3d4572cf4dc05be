-- Stored streak and shares against the persistent-fail threshold.
SELECT settlement_date, ticker, counterparty_id, received_at, days_failed_consecutive, quantity_failed,
       CASE WHEN days_failed_consecutive >= 5 AND quantity_failed >= 10000 THEN 1 ELSE 0 END AS reg_sho_threshold
FROM fail_records
