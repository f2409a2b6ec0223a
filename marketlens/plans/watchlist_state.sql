-- Watchlist entries no later matching remove call deletes.
WITH calls AS (
  SELECT DISTINCT call_id, user_email, called_at, tool, ticker, watchlist_name
  FROM tool_calls WHERE tool IN ('add_to_watchlist', 'remove_from_watchlist')
),
adds AS (
  SELECT call_id AS id, user_email, coalesce(watchlist_name, 'My Watchlist') AS watchlist,
         upper(ticker) AS ticker, called_at AS added_at
  FROM calls WHERE tool = 'add_to_watchlist'
),
removes AS (
  SELECT call_id, user_email, upper(ticker) AS ticker, watchlist_name AS name, called_at
  FROM calls WHERE tool = 'remove_from_watchlist'
)
SELECT a.id, a.user_email, a.watchlist, a.ticker, a.added_at
FROM adds a
WHERE NOT EXISTS (
  SELECT 1 FROM removes r
  WHERE r.user_email = a.user_email AND r.ticker = a.ticker
    AND (r.called_at > a.added_at OR (r.called_at = a.added_at AND r.call_id > a.id))
    AND (r.name IS NULL OR r.name = '' OR lower(r.name) = lower(a.watchlist)))
