-- Close, signed return and up flag per ticker on its latest date.
SELECT ticker, close, round(coalesce(daily_return_pct, 0), 2) AS return_pct, is_up_day
FROM summary
