-- Weekly article count and sentiment mix per publisher of the cleaned news.
SELECT publisher_name, CAST(date_trunc('week', published_ts) AS DATE) AS week_start,
       count(*) AS article_count,
       count(*) FILTER (WHERE sentiment = 'positive') AS positive_count,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative_count,
       count(*) FILTER (WHERE sentiment = 'neutral') AS neutral_count,
       sign(sum(s)) * ((2 * abs(sum(s)) * 10000 + count(*)) // (2 * count(*))) / 10000.0 + 0.0
         AS avg_sentiment_score
FROM (SELECT *, CASE sentiment WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 ELSE 0 END AS s
      FROM silver_news WHERE published_ts IS NOT NULL)
GROUP BY publisher_name, week_start
