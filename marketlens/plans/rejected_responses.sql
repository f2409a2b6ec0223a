-- Landing rows of the three feeds that yield no bronze row, with the first reason that applies.
WITH p AS (
  SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM profile_responses
),
b AS (
  SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM bar_responses
),
n AS (
  SELECT *, CASE WHEN json_valid(article) THEN article END AS j FROM news_deliveries
)
SELECT * FROM (
  SELECT 'profiles' AS feed, batch_id, ticker, ingested_at, http_status,
         CASE WHEN http_status <> 200 THEN 'http_status'
              WHEN payload IS NULL THEN 'null_payload'
              WHEN coalesce(json_type(j), '') <> 'OBJECT' THEN 'malformed_json'
              WHEN coalesce(json_type(j, '$.results'), '') <> 'OBJECT' THEN 'no_results'
         END AS reason
  FROM p
  UNION ALL
  SELECT 'bars', batch_id, ticker, ingested_at, http_status,
         CASE WHEN http_status <> 200 THEN 'http_status'
              WHEN payload IS NULL THEN 'null_payload'
              WHEN coalesce(json_type(j), '') <> 'OBJECT' THEN 'malformed_json'
              WHEN coalesce(json_type(j, '$.results'), '') <> 'ARRAY'
                   OR coalesce(json_array_length(j, '$.results'), 0) = 0 THEN 'no_results'
         END
  FROM b
  UNION ALL
  SELECT 'news', batch_id, ticker, ingested_at, CAST(NULL AS INTEGER),
         CASE WHEN article IS NULL THEN 'null_payload'
              WHEN coalesce(json_type(j), '') <> 'OBJECT' THEN 'malformed_json'
         END
  FROM n)
WHERE reason IS NOT NULL
