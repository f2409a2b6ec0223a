-- One note per distinct save_research_note call, body cut to 500 characters.
SELECT DISTINCT call_id AS id, user_email, upper(ticker) AS ticker,
       substring(coalesce(body, ''), 1, 500) AS note, called_at AS created_at
FROM tool_calls
WHERE tool = 'save_research_note'
