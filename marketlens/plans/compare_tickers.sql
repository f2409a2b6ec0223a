-- Every compare_tickers call with its known tickers ranked by return.
SELECT w.call_id, s.ticker,
       CAST(rank() OVER (PARTITION BY w.call_id ORDER BY s.daily_return_pct DESC NULLS LAST) AS INTEGER)
         AS compare_rank,
       s.name, s.close, s.daily_return_pct, s.market_cap_billions, s.avg_sentiment_score,
       s.news_count, s.is_up_day
FROM (SELECT DISTINCT call_id, upper(t) AS ticker
      FROM (SELECT DISTINCT call_id, tickers FROM tool_calls WHERE tool = 'compare_tickers'),
           unnest(tickers) AS u(t)
      WHERE t IS NOT NULL AND t <> '') w
JOIN summary s ON s.ticker = w.ticker
