-- Every get_sentiment call answered from the sentiment summary.
SELECT c.call_id, c.requested, s.ticker IS NOT NULL AS found, s.name, s.close,
       s.daily_return_pct, s.news_count, s.avg_sentiment_score, s.positive_count,
       s.negative_count, s.neutral_count,
       CASE WHEN s.ticker IS NULL THEN NULL
            WHEN s.avg_sentiment_score > 0.3 THEN 'BULLISH' WHEN s.avg_sentiment_score < -0.3 THEN 'BEARISH'
            ELSE 'NEUTRAL' END AS sentiment_signal,
       CASE WHEN s.ticker IS NULL THEN NULL
            WHEN s.news_count >= 8 THEN 'HIGH' WHEN s.news_count >= 4 THEN 'MEDIUM' ELSE 'LOW' END
         AS sentiment_confidence
FROM (SELECT DISTINCT call_id, upper(ticker) AS requested FROM tool_calls
      WHERE tool = 'get_sentiment') c
LEFT JOIN summary s ON c.requested <> '' AND s.ticker = c.requested
