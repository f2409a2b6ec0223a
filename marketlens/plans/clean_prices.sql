-- Silver prices: newest bar per (ticker, snapshot_date), then close > 0, with return, range, up flag.
WITH counted AS (
  SELECT batch_id, run_date, ingested_at, ticker, payload
  FROM bar_responses
  WHERE http_status = 200 AND json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND json_type(payload, '$.results') = 'ARRAY'
    AND json_array_length(payload, '$.results') > 0
),
elems AS (
  SELECT batch_id, run_date, ingested_at, ticker,
         unnest(json_extract(payload, '$.results[*]')) AS e
  FROM counted
),
bars AS (
  SELECT batch_id, run_date, run_date AS snapshot_date, ingested_at, ticker,
         TRY_CAST(e ->> '$.o' AS DOUBLE) AS open, TRY_CAST(e ->> '$.h' AS DOUBLE) AS high,
         TRY_CAST(e ->> '$.l' AS DOUBLE) AS low, TRY_CAST(e ->> '$.c' AS DOUBLE) AS close,
         TRY_CAST(e ->> '$.v' AS DOUBLE) AS volume, TRY_CAST(e ->> '$.vw' AS DOUBLE) AS vwap,
         TRY_CAST(e ->> '$.n' AS BIGINT) AS transactions,
         TRY_CAST(e ->> '$.t' AS BIGINT) AS timestamp_ms
  FROM elems
),
per_batch AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, ticker, snapshot_date
                                 ORDER BY timestamp_ms DESC NULLS LAST, ingested_at DESC) AS rn
    FROM bars) WHERE rn = 1
),
bronze AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, snapshot_date
                                 ORDER BY ingested_at DESC, batch_id DESC) AS rn2
    FROM per_batch) WHERE rn2 = 1
)
SELECT ticker, run_date, snapshot_date, ingested_at,
       round(open, 4) AS open, round(high, 4) AS high, round(low, 4) AS low,
       round(close, 4) AS close, volume, round(vwap, 4) AS vwap, transactions,
       CASE WHEN open <> 0 THEN round((close - open) / open * 100, 4) END AS daily_return_pct,
       round(high - low, 4) AS price_range,
       close >= open AS is_up_day
FROM bronze
WHERE close > 0
