-- Bronze prices as they stood after the 30th bar batch (batches in order of first ingestion).
WITH batches AS (
  SELECT batch_id, row_number() OVER (ORDER BY min(ingested_at), batch_id) AS version
  FROM bar_responses GROUP BY batch_id
),
counted AS (
  SELECT r.batch_id, r.run_date, r.ingested_at, r.ticker, r.payload
  FROM bar_responses r JOIN batches b USING (batch_id)
  WHERE b.version <= 30 AND r.http_status = 200 AND json_valid(r.payload)
    AND json_type(r.payload) = 'OBJECT' AND json_type(r.payload, '$.results') = 'ARRAY'
),
bars AS (
  SELECT batch_id, run_date, run_date AS snapshot_date, ingested_at, ticker,
         TRY_CAST(e ->> '$.o' AS DOUBLE) AS open, TRY_CAST(e ->> '$.h' AS DOUBLE) AS high,
         TRY_CAST(e ->> '$.l' AS DOUBLE) AS low, TRY_CAST(e ->> '$.c' AS DOUBLE) AS close,
         TRY_CAST(e ->> '$.v' AS DOUBLE) AS volume, TRY_CAST(e ->> '$.vw' AS DOUBLE) AS vwap,
         TRY_CAST(e ->> '$.n' AS BIGINT) AS transactions, TRY_CAST(e ->> '$.t' AS BIGINT) AS timestamp_ms
  FROM (SELECT *, unnest(json_extract(payload, '$.results[*]')) AS e FROM counted)
),
per_batch AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, ticker, snapshot_date
                                              ORDER BY timestamp_ms DESC NULLS LAST, ingested_at DESC) AS rn
                 FROM bars) WHERE rn = 1
)
SELECT batch_id, run_date, snapshot_date, ingested_at, ticker, open, high, low, close, volume,
       vwap, transactions, timestamp_ms
FROM (SELECT *, row_number() OVER (PARTITION BY ticker, snapshot_date
                                   ORDER BY ingested_at DESC, batch_id DESC) AS rn2
      FROM per_batch) WHERE rn2 = 1
