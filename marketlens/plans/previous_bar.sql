-- Each ticker's last cleaned bar before the latest run date.
SELECT ticker, snapshot_date, open, high, low, close, volume, vwap FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY snapshot_date DESC) AS r
  FROM silver_prices WHERE snapshot_date < (SELECT run_date FROM run)) WHERE r = 1
