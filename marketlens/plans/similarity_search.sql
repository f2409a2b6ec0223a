-- Per news-search call, the nearest corpus documents by exact cosine similarity.
WITH latest_vectors AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY text_id ORDER BY embedded_at DESC) AS rv
                 FROM text_vectors) WHERE rv = 1
),
usable AS (
  SELECT text_id, kind, CAST(vector AS DOUBLE[]) AS vector FROM latest_vectors
  WHERE vector IS NOT NULL AND coalesce(list_bool_or(list_transform(vector, lambda x: x <> 0)), false)
),
docs AS (
  SELECT text_id AS article_id, vector FROM usable
  WHERE kind IN ('news', 'profile') AND text_id IN (SELECT article_id FROM corpus)
),
search_calls AS (
  SELECT DISTINCT call_id, least(greatest(coalesce(result_limit, 3), 1), 20) AS k
  FROM tool_calls WHERE tool = 'search_news'
),
queries AS (
  SELECT c.call_id, c.k, u.vector FROM search_calls c
  JOIN usable u ON u.text_id = 'query_' || CAST(c.call_id AS VARCHAR)
),
ranked AS (
  SELECT q.call_id, d.article_id, q.k, list_cosine_similarity(q.vector, d.vector) AS score,
         row_number() OVER (PARTITION BY q.call_id
                            ORDER BY list_cosine_similarity(q.vector, d.vector) DESC, d.article_id)
           AS hit_rank
  FROM queries q, docs d
)
SELECT r.call_id, r.article_id, CAST(r.hit_rank AS INTEGER) AS hit_rank, r.score,
       c.ticker, c.title, c.sentiment, c.published_utc
FROM ranked r JOIN corpus c ON c.article_id = r.article_id
WHERE r.hit_rank <= r.k
