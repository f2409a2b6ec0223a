-- Rows removed and remaining per table after deleting accounts created before 2025-03-01.
WITH gone AS (
  SELECT DISTINCT email FROM user_accounts WHERE created_at < TIMESTAMP '2025-03-01 00:00:00'
)
SELECT 'users' AS table_name,
       count(*) FILTER (WHERE created_at < TIMESTAMP '2025-03-01 00:00:00') AS rows_removed,
       count(*) FILTER (WHERE NOT (created_at < TIMESTAMP '2025-03-01 00:00:00')) AS rows_remaining
FROM user_accounts
UNION ALL SELECT 'watchlists', count(*) FILTER (WHERE user_email IN (SELECT email FROM gone)),
       count(*) FILTER (WHERE user_email NOT IN (SELECT email FROM gone)) FROM watchlists
UNION ALL SELECT 'research_notes', count(*) FILTER (WHERE user_email IN (SELECT email FROM gone)),
       count(*) FILTER (WHERE user_email NOT IN (SELECT email FROM gone)) FROM notes
UNION ALL SELECT 'analysis_reports', count(*) FILTER (WHERE user_email IN (SELECT email FROM gone)),
       count(*) FILTER (WHERE user_email NOT IN (SELECT email FROM gone)) FROM reports
