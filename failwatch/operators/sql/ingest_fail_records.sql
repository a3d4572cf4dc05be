-- The raw table, every row kept.
SELECT * FROM fail_records
