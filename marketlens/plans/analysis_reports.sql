-- One report per distinct save_analysis_report call, text cut to 1,000 characters.
SELECT DISTINCT call_id AS id, user_email, upper(ticker) AS ticker,
       substring(coalesce(body, ''), 1, 1000) AS report_text, agent_model,
       called_at AS generated_at
FROM tool_calls
WHERE tool = 'save_analysis_report'
