-- Tables that several statements in this folder build on. A definition only uses earlier ones.

CREATE VIEW run AS
SELECT max(run_date) AS run_date FROM (
    SELECT run_date FROM profile_responses UNION ALL SELECT run_date FROM bar_responses
    UNION ALL SELECT run_date FROM news_deliveries);

CREATE VIEW bar_counted AS
SELECT batch_id, run_date, ingested_at, ticker, payload
  FROM bar_responses
  WHERE http_status = 200 AND json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND json_type(payload, '$.results') = 'ARRAY'
    AND json_array_length(payload, '$.results') > 0;

CREATE VIEW elems AS
SELECT batch_id, run_date, ingested_at, ticker,
         unnest(json_extract(payload, '$.results[*]')) AS e
  FROM bar_counted;

CREATE VIEW bars AS
SELECT batch_id, run_date, run_date AS snapshot_date, ingested_at, ticker,
         TRY_CAST(e ->> '$.o' AS DOUBLE) AS open, TRY_CAST(e ->> '$.h' AS DOUBLE) AS high,
         TRY_CAST(e ->> '$.l' AS DOUBLE) AS low, TRY_CAST(e ->> '$.c' AS DOUBLE) AS close,
         TRY_CAST(e ->> '$.v' AS DOUBLE) AS volume, TRY_CAST(e ->> '$.vw' AS DOUBLE) AS vwap,
         TRY_CAST(e ->> '$.n' AS BIGINT) AS transactions,
         TRY_CAST(e ->> '$.t' AS BIGINT) AS timestamp_ms
  FROM elems;

CREATE VIEW per_batch AS
SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, ticker, snapshot_date
                                 ORDER BY timestamp_ms DESC NULLS LAST, ingested_at DESC) AS rn
    FROM bars) WHERE rn = 1;

CREATE VIEW bronze AS
SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, snapshot_date
                                 ORDER BY ingested_at DESC, batch_id DESC) AS rn2
    FROM per_batch) WHERE rn2 = 1;

CREATE VIEW silver_prices AS
SELECT ticker, run_date, snapshot_date, ingested_at,
         round(open, 4) AS open, round(high, 4) AS high, round(low, 4) AS low,
         round(close, 4) AS close, volume, round(vwap, 4) AS vwap, transactions,
         CASE WHEN open <> 0 THEN round((close - open) / open * 100, 4) END AS daily_return_pct,
         round(high - low, 4) AS price_range, close >= open AS is_up_day
  FROM bronze WHERE close > 0;

CREATE VIEW profile_counted AS
SELECT batch_id, run_date, ingested_at, ticker, json_extract(payload, '$.results') AS r
  FROM profile_responses
  WHERE http_status = 200 AND json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND json_type(payload, '$.results') = 'OBJECT';

CREATE VIEW flat AS
SELECT batch_id, run_date, ingested_at, ticker,
         r ->> '$.name' AS name, r ->> '$.primary_exchange' AS exchange,
         CASE WHEN TRY_CAST(r ->> '$.market_cap' AS DOUBLE) <> 0
              THEN TRY_CAST(r ->> '$.market_cap' AS DOUBLE) END AS market_cap,
         r ->> '$.description' AS description, r ->> '$.homepage_url' AS homepage_url,
         TRY_CAST(r ->> '$.total_employees' AS BIGINT) AS total_employees,
         coalesce(r ->> '$.list_date', '') AS list_date,
         coalesce(r ->> '$.sic_code', '') AS sic_code,
         r ->> '$.sic_description' AS sic_description, r ->> '$.locale' AS locale,
         r ->> '$.currency_name' AS currency_name,
         coalesce(TRY_CAST(r ->> '$.active' AS BOOLEAN), true) AS active,
         r ->> '$.type' AS type
  FROM profile_counted;

CREATE VIEW newest AS
SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY ingested_at DESC, batch_id DESC) AS rn
    FROM flat) WHERE rn = 1;

CREATE VIEW silver_companies AS
SELECT *, CASE exchange WHEN 'XNAS' THEN 'NASDAQ' WHEN 'XNYS' THEN 'NYSE' WHEN 'XASE' THEN 'AMEX'
                 WHEN 'ARCX' THEN 'NYSE Arca' ELSE exchange END AS exchange_name,
         round(market_cap / 1e9, 2) AS market_cap_billions
  FROM newest;

CREATE VIEW news_flat AS
SELECT batch_id, run_date, ingested_at, ticker, article AS raw_json,
         article ->> '$.id' AS article_id, article ->> '$.title' AS title,
         article ->> '$.author' AS author, article ->> '$.published_utc' AS published_utc,
         article ->> '$.article_url' AS article_url, article ->> '$.description' AS description,
         coalesce(CAST(json_extract(article, '$.keywords') AS VARCHAR), '[]') AS keywords,
         article ->> '$.publisher.name' AS publisher_name,
         article ->> '$.insights[0].sentiment' AS sentiment
  FROM news_deliveries
  WHERE json_valid(article) AND json_type(article) = 'OBJECT';

CREATE VIEW bronze_news AS
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY article_id, ticker
                                 ORDER BY ingested_at, batch_id, raw_json) AS rn
    FROM news_flat) WHERE rn = 1;

CREATE VIEW silver_news AS
SELECT article_id, ticker, run_date, ingested_at, title, author, published_utc, article_url,
         description, keywords, publisher_name, lower(sentiment) AS sentiment,
         try_strptime(published_utc, '%Y-%m-%dT%H:%M:%SZ') AS published_ts,
         CAST(date_diff('day', CAST(try_strptime(published_utc, '%Y-%m-%dT%H:%M:%SZ') AS DATE),
                        (SELECT run_date FROM run)) AS INTEGER) AS article_age_days,
         CAST(length(description) AS INTEGER) AS description_length,
         sentiment IS NOT NULL AS has_sentiment
  FROM (SELECT *, row_number() OVER (PARTITION BY article_id
                                     ORDER BY ingested_at DESC, ticker) AS rn2
        FROM bronze_news WHERE article_id IS NOT NULL AND title IS NOT NULL)
  WHERE rn2 = 1;

CREATE VIEW latest AS
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY snapshot_date DESC) AS r
                 FROM silver_prices) WHERE r = 1;

CREATE VIEW sent AS
SELECT ticker, count(*) AS news_count,
         sign(sum(s)) * ((2 * abs(sum(s)) * 10000 + count(*)) // (2 * count(*))) / 10000.0 + 0.0
           AS avg_sentiment_score,
         count(*) FILTER (WHERE sentiment = 'positive') AS positive_count,
         count(*) FILTER (WHERE sentiment = 'negative') AS negative_count,
         count(*) FILTER (WHERE sentiment = 'neutral') AS neutral_count
  FROM (SELECT ticker, sentiment, CASE sentiment WHEN 'positive' THEN 1 WHEN 'negative' THEN -1
                                                 ELSE 0 END AS s FROM silver_news)
  GROUP BY ticker;

CREATE VIEW summary AS
SELECT l.ticker, c.name, c.exchange_name, coalesce(g.sector, c.sic_description) AS sector,
         c.market_cap_billions, l.snapshot_date, l.open, l.high, l.low, l.close, l.volume, l.vwap,
         l.daily_return_pct, l.price_range, l.is_up_day, s.news_count, s.avg_sentiment_score,
         s.positive_count, s.negative_count, s.neutral_count
  FROM latest l
  LEFT JOIN silver_companies c ON c.ticker = l.ticker
  LEFT JOIN ticker_registry g ON g.ticker = l.ticker
  LEFT JOIN sent s ON s.ticker = l.ticker;

CREATE VIEW corpus AS
SELECT article_id, ticker, title, description,
         concat_ws(' | ', coalesce(ticker, ''), coalesce(title, ''), coalesce(description, ''))
           AS search_text,
         publisher_name, sentiment, published_utc, published_ts, article_age_days, has_sentiment
  FROM silver_news
  UNION ALL
  SELECT 'company_' || ticker, ticker, name, description,
         concat_ws(' | ', ticker, name, description),
         'Company Profile', 'neutral', CAST((SELECT run_date FROM run) AS VARCHAR),
         CAST((SELECT run_date FROM run) AS TIMESTAMP), 0, false
  FROM silver_companies WHERE description IS NOT NULL;

CREATE VIEW bronze_companies AS
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker, run_date
                                              ORDER BY ingested_at DESC, batch_id DESC) AS rnb
                 FROM flat) WHERE rnb = 1;

CREATE VIEW calls AS
SELECT DISTINCT call_id, user_email, called_at, tool, ticker, watchlist_name, body, agent_model
  FROM tool_calls;

CREATE VIEW adds AS
SELECT call_id AS id, user_email, coalesce(watchlist_name, 'My Watchlist') AS watchlist,
         upper(ticker) AS ticker, called_at AS added_at
  FROM calls WHERE tool = 'add_to_watchlist';

CREATE VIEW removes AS
SELECT call_id, user_email, upper(ticker) AS ticker, watchlist_name AS name, called_at
  FROM calls WHERE tool = 'remove_from_watchlist';

CREATE VIEW watchlists AS
SELECT a.* FROM adds a
  WHERE NOT EXISTS (
    SELECT 1 FROM removes r
    WHERE r.user_email = a.user_email AND r.ticker = a.ticker
      AND (r.called_at > a.added_at OR (r.called_at = a.added_at AND r.call_id > a.id))
      AND (r.name IS NULL OR r.name = '' OR lower(r.name) = lower(a.watchlist)));

CREATE VIEW notes AS
SELECT call_id AS id, user_email, upper(ticker) AS ticker,
         substring(coalesce(body, ''), 1, 500) AS note, called_at AS created_at
  FROM calls WHERE tool = 'save_research_note';

CREATE VIEW reports AS
SELECT call_id AS id, user_email, upper(ticker) AS ticker,
         substring(coalesce(body, ''), 1, 1000) AS report_text, agent_model,
         called_at AS generated_at
  FROM calls WHERE tool = 'save_analysis_report';

CREATE VIEW counted AS
SELECT batch_id, run_date, ingested_at, ticker, json_extract(payload, '$.results') AS r
  FROM profile_responses
  WHERE http_status = 200 AND json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND json_type(payload, '$.results') = 'OBJECT';

CREATE VIEW hist_sent AS
SELECT p.ticker, p.snapshot_date, count(n.ticker) AS n,
         sum(CASE n.sentiment WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 ELSE 0 END) AS s,
         count(*) FILTER (WHERE n.sentiment = 'positive') AS pos,
         count(*) FILTER (WHERE n.sentiment = 'negative') AS neg,
         count(*) FILTER (WHERE n.sentiment = 'neutral') AS neu
  FROM silver_prices p
  LEFT JOIN silver_news n ON n.ticker = p.ticker AND n.published_ts IS NOT NULL
                         AND CAST(n.published_ts AS DATE) <= p.snapshot_date
  GROUP BY p.ticker, p.snapshot_date;

CREATE VIEW history AS
SELECT p.ticker, c.name, c.exchange_name, coalesce(g.sector, c.sic_description) AS sector,
         c.market_cap_billions, p.snapshot_date, p.open, p.high, p.low, p.close, p.volume, p.vwap,
         p.daily_return_pct, p.price_range, p.is_up_day,
         CASE WHEN h.n > 0 THEN h.n END AS news_count,
         CASE WHEN h.n > 0 THEN sign(h.s) * ((2 * abs(h.s) * 10000 + h.n) // (2 * h.n)) / 10000.0 + 0.0 END
           AS avg_sentiment_score,
         CASE WHEN h.n > 0 THEN h.pos END AS positive_count,
         CASE WHEN h.n > 0 THEN h.neg END AS negative_count,
         CASE WHEN h.n > 0 THEN h.neu END AS neutral_count
  FROM silver_prices p
  LEFT JOIN silver_companies c ON c.ticker = p.ticker
  LEFT JOIN ticker_registry g ON g.ticker = p.ticker
  LEFT JOIN hist_sent h ON h.ticker = p.ticker AND h.snapshot_date = p.snapshot_date;

