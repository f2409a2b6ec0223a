-- Silver news: one row per article with parsed time, age, length and sentiment.
SELECT article_id, ticker, run_date, ingested_at, title, author, published_utc, article_url,
       description, publisher_name, sentiment, published_ts, article_age_days,
       description_length, has_sentiment
FROM silver_news
