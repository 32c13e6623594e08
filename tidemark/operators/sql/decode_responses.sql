-- Status checks and body decoding of every response.
WITH resp AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY requested_at) AS rn FROM api_responses)
  WHERE rn = 1),
rj AS (
  SELECT *,
    CASE WHEN json_valid(body) THEN json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' ELSE false END AS body_json,
    CASE WHEN regexp_replace(url, '[?#].*$', '') LIKE '%/bulk-data' THEN 'bulk-data'
         WHEN regexp_replace(url, '[?#].*$', '') LIKE '%/cards/search' THEN 'search' END AS endpoint
  FROM resp),
rk AS (
  SELECT *, CAST(CASE WHEN body_json THEN body END AS JSON) AS j FROM rj),
rd AS (SELECT *, body_json AND coalesce(json_type(j, '$.data') = 'ARRAY', false) AS has_data FROM rk),
man AS (SELECT * FROM rd WHERE endpoint = 'bulk-data' AND NOT (status BETWEEN 400 AND 599) AND has_data),
ent AS (
  SELECT m.request_id, m.requested_at, CAST(e.pos - 1 AS INT) AS pos,
    CASE WHEN json_type(e.v) = 'OBJECT' THEN
      CASE WHEN json_type(e.v, '$.type') = 'VARCHAR' THEN json_extract_string(e.v, '$.type')
           WHEN json_type(e.v, '$.type') <> 'NULL' THEN CAST(json_extract(e.v, '$.type') AS VARCHAR) END END AS type,
    CASE WHEN json_type(e.v) = 'OBJECT' THEN
      CASE WHEN json_type(e.v, '$.download_uri') = 'VARCHAR' THEN json_extract_string(e.v, '$.download_uri')
           WHEN json_type(e.v, '$.download_uri') <> 'NULL' THEN CAST(json_extract(e.v, '$.download_uri') AS VARCHAR) END END AS download_uri,
    CASE WHEN json_type(e.v) = 'OBJECT' THEN
      CASE WHEN json_type(e.v, '$.updated_at') = 'VARCHAR' THEN json_extract_string(e.v, '$.updated_at')
           WHEN json_type(e.v, '$.updated_at') <> 'NULL' THEN CAST(json_extract(e.v, '$.updated_at') AS VARCHAR) END END AS updated_at
  FROM man m, unnest(CAST(json_extract(m.j, '$.data') AS JSON[])) WITH ORDINALITY AS e(v, pos)),
fm AS (SELECT request_id, min(pos) AS first_pos FROM ent WHERE type = 'default_cards' GROUP BY request_id),
res AS (
  SELECT m.request_id, m.requested_at, f.first_pos IS NOT NULL AS found, e.download_uri,
    CASE WHEN f.first_pos IS NULL THEN 'not_found' WHEN e.download_uri IS NULL THEN 'no_uri' END AS error,
    CAST(json_array_length(json_extract(m.j, '$.data')) AS INT) AS entries
  FROM man m LEFT JOIN fm f ON f.request_id = m.request_id
  LEFT JOIN ent e ON e.request_id = f.request_id AND e.pos = f.first_pos)
SELECT request_id, endpoint, status, NOT (status BETWEEN 400 AND 599) AS ingest_accepted,
  status = 200 AS probe_accepted, body_json,
  CASE WHEN status BETWEEN 400 AND 599 THEN 'http_error' WHEN NOT body_json THEN 'bad_body' END AS error FROM rd
