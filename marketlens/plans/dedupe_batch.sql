-- Per feed and batch: rows derived before any merge, distinct bronze keys among them, rows dropped.
WITH profiles AS (
  SELECT batch_id, ticker AS k1, CAST(run_date AS VARCHAR) AS k2
  FROM profile_responses
  WHERE http_status = 200 AND json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND json_type(payload, '$.results') = 'OBJECT'
),
bars AS (
  SELECT batch_id, ticker AS k1, CAST(run_date AS VARCHAR) AS k2
  FROM (SELECT batch_id, ticker, run_date, unnest(json_extract(payload, '$.results[*]')) AS e
        FROM bar_responses
        WHERE http_status = 200 AND json_valid(payload) AND json_type(payload) = 'OBJECT'
          AND json_type(payload, '$.results') = 'ARRAY')
),
news AS (
  SELECT batch_id, article ->> '$.id' AS k1, ticker AS k2
  FROM news_deliveries WHERE json_valid(article) AND json_type(article) = 'OBJECT'
),
rows_ AS (
  SELECT 'profiles' AS feed, * FROM profiles UNION ALL SELECT 'bars', * FROM bars
  UNION ALL SELECT 'news', * FROM news
)
SELECT feed, batch_id, count(*) AS rows_in,
       count(DISTINCT (coalesce(k1, '<null>'), k1 IS NULL, coalesce(k2, '<null>'), k2 IS NULL))
         AS rows_kept,
       count(*) - count(DISTINCT (coalesce(k1, '<null>'), k1 IS NULL, coalesce(k2, '<null>'),
                                  k2 IS NULL)) AS rows_dropped
FROM rows_ GROUP BY feed, batch_id
