-- Normalised search texts with their counts and first and last time asked.
WITH t AS (
  SELECT lower(regexp_replace(trim(q, E' \t\n\r\f\x0B'), '\s+', ' ', 'g')) AS term, asked_at
  FROM search_requests WHERE q IS NOT NULL)
SELECT term, count(*) AS requests, min(asked_at) AS first_asked, max(asked_at) AS last_asked
FROM t WHERE term <> '' GROUP BY term
