-- Per ticker with bars: runs between its newest usable profile and its newest valid bar.
WITH ordinals AS (
  SELECT run_date, row_number() OVER (ORDER BY run_date) AS ord FROM (
    SELECT DISTINCT run_date FROM (
      SELECT run_date FROM profile_responses UNION ALL SELECT run_date FROM bar_responses
      UNION ALL SELECT run_date FROM news_deliveries))
),
bar AS (
  SELECT ticker, max(snapshot_date) AS latest_bar_date FROM silver_prices GROUP BY ticker
),
prof AS (
  SELECT ticker, max(run_date) AS latest_profile_date FROM bronze_companies GROUP BY ticker
)
SELECT b.ticker, p.latest_profile_date, b.latest_bar_date,
       CAST(ob.ord - op.ord AS INTEGER) AS runs_behind,
       coalesce(ob.ord - op.ord > 5, true) AS stale
FROM bar b LEFT JOIN prof p USING (ticker)
LEFT JOIN ordinals ob ON ob.run_date = b.latest_bar_date
LEFT JOIN ordinals op ON op.run_date = p.latest_profile_date
