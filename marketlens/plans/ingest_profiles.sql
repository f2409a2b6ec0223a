-- Bronze companies: counted profile responses, newest per (ticker, run_date).
WITH newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, run_date
                                 ORDER BY ingested_at DESC, batch_id DESC) AS rn
    FROM counted) WHERE rn = 1
)
SELECT batch_id, run_date, ingested_at, ticker, r ->> '$.name' AS name,
       r ->> '$.primary_exchange' AS exchange,
       CASE WHEN TRY_CAST(r ->> '$.market_cap' AS DOUBLE) <> 0
            THEN TRY_CAST(r ->> '$.market_cap' AS DOUBLE) END AS market_cap,
       r ->> '$.description' AS description, r ->> '$.homepage_url' AS homepage_url,
       TRY_CAST(r ->> '$.total_employees' AS BIGINT) AS total_employees,
       coalesce(r ->> '$.list_date', '') AS list_date, coalesce(r ->> '$.sic_code', '') AS sic_code,
       r ->> '$.sic_description' AS sic_description, r ->> '$.locale' AS locale,
       r ->> '$.currency_name' AS currency_name,
       coalesce(TRY_CAST(r ->> '$.active' AS BOOLEAN), true) AS active, r ->> '$.type' AS type
FROM newest
