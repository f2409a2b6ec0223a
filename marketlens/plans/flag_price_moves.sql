-- Every market-wide price-move call: the ten largest moves past its threshold.
SELECT c.call_id, m.ticker, c.threshold_pct, m.name, m.close, m.daily_return_pct,
       CASE WHEN m.daily_return_pct > 0 THEN 'UP' WHEN m.daily_return_pct < 0 THEN 'DOWN'
            ELSE 'FLAT' END AS direction,
       CASE WHEN m.avg_sentiment_score > 0.3 THEN 'BULLISH'
            WHEN m.avg_sentiment_score < -0.3 THEN 'BEARISH' ELSE 'NEUTRAL' END AS sentiment
FROM (SELECT DISTINCT call_id, abs(coalesce(CASE WHEN regexp_full_match(trim(threshold_pct),
                                          '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                   THEN TRY_CAST(trim(threshold_pct) AS DOUBLE) END, 2.0)) AS threshold_pct
      FROM tool_calls WHERE tool = 'flag_price_moves' AND (ticker IS NULL OR ticker = '')) c
JOIN (SELECT *, row_number() OVER (ORDER BY abs(daily_return_pct) DESC, ticker) AS pos
      FROM summary WHERE daily_return_pct IS NOT NULL) m
  ON abs(m.daily_return_pct) >= c.threshold_pct
 AND m.pos <= 10
