-- Sentiment signal and confidence per ticker.
SELECT ticker, name, close, daily_return_pct, news_count, avg_sentiment_score, positive_count,
       negative_count, neutral_count,
       CASE WHEN avg_sentiment_score > 0.3 THEN 'BULLISH' WHEN avg_sentiment_score < -0.3 THEN 'BEARISH'
            ELSE 'NEUTRAL' END AS sentiment_signal,
       CASE WHEN news_count >= 8 THEN 'HIGH' WHEN news_count >= 4 THEN 'MEDIUM' ELSE 'LOW' END
         AS sentiment_confidence
FROM summary
