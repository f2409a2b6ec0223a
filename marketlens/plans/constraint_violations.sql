-- User and record rows breaking key, not-null, length and foreign-key rules.
SELECT DISTINCT * FROM (
  SELECT 'users' AS table_name, user_id AS row_id, 'not_null' AS rule, 'name' AS column_name
  FROM user_accounts WHERE name IS NULL
  UNION ALL SELECT 'users', user_id, 'not_null', 'email' FROM user_accounts WHERE email IS NULL
  UNION ALL SELECT 'users', user_id, 'too_long', 'name' FROM user_accounts WHERE length(name) > 120
  UNION ALL SELECT 'users', user_id, 'too_long', 'email' FROM user_accounts WHERE length(email) > 255
  UNION ALL SELECT 'users', u.user_id, 'duplicate', 'email' FROM user_accounts u
    WHERE (SELECT count(*) FROM user_accounts x WHERE x.email = u.email) > 1
  UNION ALL SELECT 'watchlists', CAST(id AS VARCHAR), 'fk_user', 'user_email' FROM watchlists
    WHERE user_email NOT IN (SELECT email FROM user_accounts WHERE email IS NOT NULL)
  UNION ALL SELECT 'watchlists', CAST(id AS VARCHAR), 'too_long', 'watchlist' FROM watchlists
    WHERE length(watchlist) > 120
  UNION ALL SELECT 'watchlists', CAST(id AS VARCHAR), 'too_long', 'ticker' FROM watchlists
    WHERE length(ticker) > 10
  UNION ALL SELECT 'watchlists', CAST(id AS VARCHAR), 'not_null', 'ticker' FROM watchlists
    WHERE ticker IS NULL
  UNION ALL SELECT 'research_notes', CAST(id AS VARCHAR), 'fk_user', 'user_email' FROM notes
    WHERE user_email NOT IN (SELECT email FROM user_accounts WHERE email IS NOT NULL)
  UNION ALL SELECT 'research_notes', CAST(id AS VARCHAR), 'fk_company', 'ticker' FROM notes
    WHERE ticker IS NULL OR ticker NOT IN (SELECT ticker FROM silver_companies)
  UNION ALL SELECT 'research_notes', CAST(id AS VARCHAR), 'too_long', 'ticker' FROM notes
    WHERE length(ticker) > 10
  UNION ALL SELECT 'analysis_reports', CAST(id AS VARCHAR), 'fk_user', 'user_email' FROM reports
    WHERE user_email NOT IN (SELECT email FROM user_accounts WHERE email IS NOT NULL)
  UNION ALL SELECT 'analysis_reports', CAST(id AS VARCHAR), 'fk_company', 'ticker' FROM reports
    WHERE ticker IS NULL OR ticker NOT IN (SELECT ticker FROM silver_companies)
  UNION ALL SELECT 'analysis_reports', CAST(id AS VARCHAR), 'too_long', 'ticker' FROM reports
    WHERE length(ticker) > 10
  UNION ALL SELECT 'analysis_reports', CAST(id AS VARCHAR), 'too_long', 'agent_model' FROM reports
    WHERE length(agent_model) > 80)
