-- Registry after switching Utilities off, then ZQQQ on; only active changes.
SELECT ticker, name, sector,
       CASE WHEN ticker = 'ZQQQ' THEN true WHEN sector = 'Utilities' THEN false ELSE active END
         AS active,
       added_at, notes
FROM ticker_registry
