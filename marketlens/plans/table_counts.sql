-- Rows per layer table, and for bronze the rows written by the last batch.
WITH batch_order AS (
  SELECT batch_id, row_number() OVER (ORDER BY min(ingested_at), batch_id) AS version
  FROM (SELECT batch_id, ingested_at FROM profile_responses UNION ALL
        SELECT batch_id, ingested_at FROM bar_responses UNION ALL
        SELECT batch_id, ingested_at FROM news_deliveries)
  GROUP BY batch_id
)
SELECT 'bronze_companies' AS table_name, count(*) AS row_count,
       count(*) FILTER (WHERE batch_id = (SELECT batch_id FROM batch_order
                                          WHERE version = (SELECT max(version) FROM batch_order)))
         AS rows_last_batch FROM bronze_companies
UNION ALL SELECT 'bronze_prices', count(*),
       count(*) FILTER (WHERE batch_id = (SELECT batch_id FROM batch_order
                                          WHERE version = (SELECT max(version) FROM batch_order)))
  FROM bronze
UNION ALL SELECT 'bronze_news', count(*),
       count(*) FILTER (WHERE batch_id = (SELECT batch_id FROM batch_order
                                          WHERE version = (SELECT max(version) FROM batch_order)))
  FROM bronze_news
UNION ALL SELECT 'silver_companies', count(*), CAST(NULL AS BIGINT) FROM silver_companies
UNION ALL SELECT 'silver_prices', count(*), CAST(NULL AS BIGINT) FROM silver_prices
UNION ALL SELECT 'silver_news', count(*), CAST(NULL AS BIGINT) FROM silver_news
UNION ALL SELECT 'gold_summary', count(*), CAST(NULL AS BIGINT) FROM summary
UNION ALL SELECT 'gold_sectors', count(DISTINCT coalesce(sector, '<null>')), CAST(NULL AS BIGINT) FROM summary
UNION ALL SELECT 'gold_sentiment', count(*), CAST(NULL AS BIGINT) FROM summary
UNION ALL SELECT 'gold_movers', count(*), CAST(NULL AS BIGINT) FROM summary
