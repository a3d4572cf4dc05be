-- Security and counterparty attributes of each distinct (ticker, counterparty) pair.
SELECT p.ticker, p.counterparty_id, s.sector, s.market_cap_tier,
       CASE WHEN s.sector IS NULL THEN NULL WHEN s.sector IN ('ETF', 'Bond ETF') THEN s.sector
            ELSE s.sector || ' Equity' END AS asset_class,
       c.counterparty_type, c.counterparty_size
FROM (SELECT DISTINCT ticker, counterparty_id FROM fail_records) p
LEFT JOIN securities s ON s.ticker = p.ticker
LEFT JOIN counterparties c ON c.counterparty_id = p.counterparty_id
