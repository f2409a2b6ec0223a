-- Active registry tickers by sector (nulls first) and ticker.
SELECT ticker, name, sector
FROM ticker_registry
WHERE active = true
ORDER BY sector ASC NULLS FIRST, ticker ASC
