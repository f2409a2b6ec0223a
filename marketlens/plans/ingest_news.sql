-- Bronze news: earliest delivery per (article_id, ticker).
SELECT batch_id, run_date, ingested_at, ticker, article_id, title, author, published_utc,
       article_url, description, publisher_name, sentiment, raw_json
FROM bronze_news
