-- Per bronze table and batch: earliest run date and surviving rows.
SELECT 'bronze_companies' AS table_name, batch_id, min(run_date) AS first_run_date,
       count(*) AS surviving_rows FROM bronze_companies GROUP BY batch_id
UNION ALL
SELECT 'bronze_prices', batch_id, min(run_date), count(*) FROM bronze GROUP BY batch_id
UNION ALL
SELECT 'bronze_news', batch_id, min(run_date), count(*) FROM bronze_news GROUP BY batch_id
