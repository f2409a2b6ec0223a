-- The ten newest rows of each user table, with a report preview.
SELECT table_name, id, user_email, ticker, written_at, preview FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY written_at DESC, id DESC) AS rn
  FROM (SELECT 'watchlists' AS table_name, id, user_email, ticker, added_at AS written_at,
               CAST(NULL AS VARCHAR) AS preview FROM watchlists
        UNION ALL SELECT 'research_notes', id, user_email, ticker, created_at, NULL FROM notes
        UNION ALL SELECT 'analysis_reports', id, user_email, ticker, generated_at,
                         substring(report_text, 1, 200) FROM reports))
WHERE rn <= 10
