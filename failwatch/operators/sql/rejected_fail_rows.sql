-- Raw rows the clean rule drops, with the first rule each breaks.
SELECT * FROM (
  SELECT *, CASE WHEN quantity_failed IS NULL OR quantity_failed <= 0 THEN 'quantity'
                 WHEN price_usd IS NULL OR price_usd <= 0 THEN 'price'
                 WHEN settlement_lag_days IS NULL OR settlement_lag_days < 1 OR settlement_lag_days > 10 THEN 'lag'
            END AS reject_reason
  FROM fail_records) WHERE reject_reason IS NOT NULL
