-- Every single-ticker price-move call: flagged or not, with a message.
SELECT call_id, requested, found, threshold_pct,
       CASE WHEN found THEN ret END AS daily_return_pct,
       CASE WHEN found THEN abs(ret) >= threshold_pct END AS flagged,
       CASE WHEN found THEN CASE WHEN ret > 0 THEN 'UP' WHEN ret < 0 THEN 'DOWN' ELSE 'FLAT' END END
         AS direction,
       CASE WHEN found THEN requested || ' moved ' || printf('%+.2f', round(ret, 2)) || '% — '
            || CASE WHEN abs(ret) >= threshold_pct THEN 'exceeds' ELSE 'within' END
            || ' +/-' || printf('%.1f', round(threshold_pct, 1)) || '% threshold' END AS message
FROM (
  SELECT c.call_id, c.requested, s.ticker IS NOT NULL AS found, c.threshold_pct,
         coalesce(s.daily_return_pct, 0.0) AS ret
  FROM (SELECT DISTINCT call_id, upper(ticker) AS requested,
               abs(coalesce(CASE WHEN regexp_full_match(trim(threshold_pct),
                                                        '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                                 THEN TRY_CAST(trim(threshold_pct) AS DOUBLE) END, 2.0))
                 AS threshold_pct
        FROM tool_calls
        WHERE tool = 'flag_price_moves' AND ticker IS NOT NULL AND ticker <> '') c
  LEFT JOIN summary s ON s.ticker = c.requested)
