-- Fail-record keys that match no dimension row.
SELECT 'ticker' AS key_type, ticker AS key_value, count(*) AS rows FROM fail_records
WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM securities WHERE ticker IS NOT NULL) GROUP BY ticker
UNION ALL
SELECT 'counterparty', counterparty_id, count(*) FROM fail_records
WHERE counterparty_id IS NOT NULL
  AND counterparty_id NOT IN (SELECT counterparty_id FROM counterparties WHERE counterparty_id IS NOT NULL)
GROUP BY counterparty_id
