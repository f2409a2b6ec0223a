-- Per feed and batch: landed, counted and rejected rows, requested tickers, active tickers missing.
WITH p AS (
  SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM profile_responses
),
b AS (
  SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM bar_responses
),
n AS (
  SELECT *, CASE WHEN json_valid(article) THEN article END AS j FROM news_deliveries
),
landed AS (
  SELECT 'profiles' AS feed, batch_id, run_date, ticker,
         http_status = 200 AND coalesce(json_type(j), '') = 'OBJECT'
           AND coalesce(json_type(j, '$.results'), '') = 'OBJECT' AS ok
  FROM p
  UNION ALL
  SELECT 'bars', batch_id, run_date, ticker,
         http_status = 200 AND coalesce(json_type(j), '') = 'OBJECT'
           AND coalesce(json_type(j, '$.results'), '') = 'ARRAY'
           AND coalesce(json_array_length(j, '$.results'), 0) > 0
  FROM b
  UNION ALL
  SELECT 'news', batch_id, run_date, ticker, coalesce(json_type(j), '') = 'OBJECT'
  FROM n
),
active AS (
  SELECT DISTINCT ticker FROM ticker_registry WHERE active
)
SELECT feed, batch_id, min(run_date) AS run_date, count(*) AS landed_rows,
       count(*) FILTER (WHERE coalesce(ok, false)) AS counted_rows,
       count(*) FILTER (WHERE NOT coalesce(ok, false)) AS rejected_rows,
       count(DISTINCT ticker) AS tickers_requested,
       (SELECT count(*) FROM active)
         - count(DISTINCT ticker) FILTER (WHERE ticker IN (SELECT ticker FROM active))
         AS active_missing
FROM landed GROUP BY feed, batch_id
