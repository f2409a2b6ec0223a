-- Sector totals over active registry tickers.
SELECT g.sector, count(*) AS ticker_count,
       sum(round(s.market_cap_billions * 100)) / 100.0 AS total_market_cap_billions,
       sign(sum(CAST(round(s.daily_return_pct * 10000) AS BIGINT))) * ((2 * abs(sum(CAST(round(s.daily_return_pct * 10000) AS BIGINT))) + count(s.daily_return_pct)) // (2 * count(s.daily_return_pct))) / 10000.0 + 0.0 AS avg_daily_return_pct,
       sign(sum(CAST(round(s.avg_sentiment_score * 10000) AS BIGINT))) * ((2 * abs(sum(CAST(round(s.avg_sentiment_score * 10000) AS BIGINT))) + count(s.avg_sentiment_score)) // (2 * count(s.avg_sentiment_score))) / 10000.0 + 0.0 AS avg_sentiment_score,
       sum(s.news_count) AS total_news_count
FROM ticker_registry g JOIN summary s ON s.ticker = g.ticker
WHERE g.active
GROUP BY g.sector
