-- Backlog rows and keys per feed before and after keeping the earliest ingestion per key.
WITH profiles AS (
  SELECT ticker AS k1, CAST(run_date AS VARCHAR) AS k2, ingested_at FROM profile_responses
  WHERE http_status = 200 AND json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND json_type(payload, '$.results') = 'OBJECT'
),
bars AS (
  SELECT ticker AS k1, CAST(run_date AS VARCHAR) AS k2, ingested_at
  FROM (SELECT ticker, run_date, ingested_at, unnest(json_extract(payload, '$.results[*]')) AS e
        FROM bar_responses
        WHERE http_status = 200 AND json_valid(payload) AND json_type(payload) = 'OBJECT'
          AND json_type(payload, '$.results') = 'ARRAY')
),
news AS (
  SELECT article ->> '$.id' AS k1, ticker AS k2, ingested_at
  FROM news_deliveries WHERE json_valid(article) AND json_type(article) = 'OBJECT'
),
backlog AS (
  SELECT 'profiles' AS feed, * FROM profiles UNION ALL SELECT 'bars', * FROM bars
  UNION ALL SELECT 'news', * FROM news
),
cleaned AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feed, k1, k2 ORDER BY ingested_at) AS rn
                 FROM backlog) WHERE rn = 1
)
SELECT b.feed, b.rows_before, b.keys_before, c.rows_after, c.keys_after
FROM (SELECT feed, count(*) AS rows_before,
             count(DISTINCT (k1, k2)) FILTER (WHERE k1 IS NOT NULL AND k2 IS NOT NULL) AS keys_before
      FROM backlog GROUP BY feed) b
JOIN (SELECT feed, count(*) AS rows_after,
             count(DISTINCT (k1, k2)) FILTER (WHERE k1 IS NOT NULL AND k2 IS NOT NULL) AS keys_after
      FROM cleaned GROUP BY feed) c USING (feed)
