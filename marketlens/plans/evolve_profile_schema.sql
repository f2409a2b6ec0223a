-- Bronze company keys with ticker_root from the surviving profile response (null where absent).
WITH newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, run_date
                                 ORDER BY ingested_at DESC, batch_id DESC) AS rn
    FROM counted) WHERE rn = 1
)
SELECT ticker, run_date, r ->> '$.ticker_root' AS ticker_root
FROM newest
