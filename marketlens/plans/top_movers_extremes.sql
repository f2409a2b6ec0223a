-- Every get_top_movers call: strongest gainers and worst losers.
WITH movers AS (
  SELECT CAST(rank() OVER (ORDER BY daily_return_pct DESC NULLS LAST) AS INTEGER) AS return_rank,
         ticker, name, close, daily_return_pct,
         CASE WHEN daily_return_pct > 0 THEN 'GAINER' WHEN daily_return_pct < 0 THEN 'LOSER'
              ELSE 'FLAT' END AS mover_type, avg_sentiment_score
  FROM summary
),
mover_calls AS (
  SELECT DISTINCT call_id, least(greatest(coalesce(result_limit, 5), 1), 25) AS lim
  FROM tool_calls WHERE tool = 'get_top_movers'
)
SELECT c.call_id, m.side, m.return_rank, m.ticker, m.name, m.close, m.daily_return_pct,
       m.mover_type, m.avg_sentiment_score
FROM mover_calls c JOIN (
  SELECT *, CASE mover_type WHEN 'GAINER' THEN 'gainers' ELSE 'losers' END AS side,
         row_number() OVER (PARTITION BY mover_type ORDER BY
           CASE WHEN mover_type = 'GAINER' THEN -daily_return_pct ELSE daily_return_pct END,
           ticker) AS pos
  FROM movers WHERE mover_type <> 'FLAT') m ON m.pos <= c.lim
