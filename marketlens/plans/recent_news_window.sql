-- Per ticker, the newest ten stored articles published on or after the run date minus seven days.
WITH flat AS (
  SELECT batch_id, ingested_at, ticker, article, article ->> '$.id' AS article_id,
         try_strptime(article ->> '$.published_utc', '%Y-%m-%dT%H:%M:%SZ') AS published_ts
  FROM news_deliveries WHERE json_valid(article) AND json_type(article) = 'OBJECT'
),
bronze AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY article_id, ticker
                                              ORDER BY ingested_at, batch_id, article) AS rn
                 FROM flat) WHERE rn = 1
),
ranked AS (
  SELECT ticker, article_id, published_ts,
         CAST(row_number() OVER (PARTITION BY ticker ORDER BY published_ts DESC, article_id) AS INTEGER)
           AS news_rank
  FROM bronze
  WHERE article_id IS NOT NULL AND published_ts IS NOT NULL
    AND published_ts >= CAST((SELECT max(run_date) FROM news_deliveries) - INTERVAL 7 DAY AS TIMESTAMP)
)
SELECT * FROM ranked WHERE news_rank <= 10
