-- Legacy runs and whether a crash cut them short.
WITH lg AS (SELECT *, try_strptime(timestamp, '%d/%m/%Y, %H:%M:%S') AS ts0 FROM price_log),
lg2 AS (
  SELECT *,
    CASE WHEN strftime(ts0, '%d/%m/%Y, %H:%M:%S') = timestamp THEN ts0 END AS oat,
    CASE WHEN regexp_full_match(usd, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(usd, E' \t\n\r\f\x0B') AS DOUBLE) END AS u0,
    coalesce(timestamp = 'timestamp' AND name = 'name' AND id = 'id' AND collector_number = 'collector_number'
             AND set = 'set' AND rarity = 'rarity' AND usd = 'usd', false) AS is_header,
    (collector_number IS NULL AND set IS NULL AND rarity IS NULL AND usd IS NULL) AS is_cut
  FROM lg),
imp AS (
  SELECT line_id, strftime(oat, '%Y%m%dT%H%M%S') AS snapshot_id, oat AS observed_at,
         name, id, collector_number, set, rarity, u0 AS usd
  FROM lg2 WHERE NOT is_header AND NOT is_cut AND oat IS NOT NULL AND isfinite(u0))
SELECT timestamp, count(*) AS lines, min(line_id) AS first_line, max(line_id) AS last_line, bool_or(is_cut) AS partial
FROM lg2 WHERE NOT is_header GROUP BY timestamp
