-- Rows against distinct keys (no null part) and rows with a null key part.
SELECT 'bronze_companies' AS table_name, count(*) AS row_count,
       count(DISTINCT (ticker, run_date)) FILTER (WHERE ticker IS NOT NULL AND run_date IS NOT NULL)
         AS distinct_keys,
       count(*) FILTER (WHERE ticker IS NULL OR run_date IS NULL) AS null_keys
FROM bronze_companies
UNION ALL
SELECT 'bronze_prices', count(*),
       count(DISTINCT (ticker, snapshot_date)) FILTER (WHERE ticker IS NOT NULL AND snapshot_date IS NOT NULL),
       count(*) FILTER (WHERE ticker IS NULL OR snapshot_date IS NULL)
FROM bronze
UNION ALL
SELECT 'bronze_news', count(*),
       count(DISTINCT (article_id, ticker)) FILTER (WHERE article_id IS NOT NULL AND ticker IS NOT NULL),
       count(*) FILTER (WHERE article_id IS NULL OR ticker IS NULL)
FROM bronze_news
UNION ALL
SELECT 'silver_companies', count(*), count(DISTINCT ticker), count(*) FILTER (WHERE ticker IS NULL)
FROM silver_companies
UNION ALL
SELECT 'silver_prices', count(*),
       count(DISTINCT (ticker, snapshot_date)) FILTER (WHERE ticker IS NOT NULL AND snapshot_date IS NOT NULL),
       count(*) FILTER (WHERE ticker IS NULL OR snapshot_date IS NULL)
FROM silver_prices
UNION ALL
SELECT 'silver_news', count(*), count(DISTINCT article_id), count(*) FILTER (WHERE article_id IS NULL)
FROM silver_news
