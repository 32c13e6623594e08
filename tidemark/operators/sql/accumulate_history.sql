-- Bag union of log and bulk rows.
WITH counted AS (
  SELECT file_id, snapshot_id, shard, landed_at FROM (
    SELECT file_id, snapshot_id, shard, landed_at,
           row_number() OVER (PARTITION BY snapshot_id, shard ORDER BY landed_at, file_id) AS rn
    FROM landed_files) WHERE rn = 1),
objs AS (
  SELECT f.snapshot_id, o.file_id, o.pos, o.body,
         CASE WHEN json_valid(o.body) THEN json_type(CASE WHEN json_valid(o.body) THEN o.body END) = 'OBJECT'
              ELSE false END AS is_obj
  FROM card_objects o JOIN counted f ON f.file_id = o.file_id),
health AS (SELECT snapshot_id, NOT bool_and(is_obj) AS corrupt FROM objs GROUP BY snapshot_id),
jj AS (SELECT *, CAST(CASE WHEN is_obj THEN body END AS JSON) AS j FROM objs),
dec AS (
  SELECT snapshot_id, file_id, pos, body, is_obj,
    CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN json_extract_string(j, '$.name') END AS name,
    CASE WHEN json_type(j, '$.id') = 'VARCHAR' THEN json_extract_string(j, '$.id') END AS id,
    CASE WHEN json_type(j, '$.collector_number') = 'VARCHAR' THEN json_extract_string(j, '$.collector_number') END AS collector_number,
    CASE WHEN json_type(j, '$.set') = 'VARCHAR' THEN json_extract_string(j, '$.set') END AS set,
    CASE WHEN json_type(j, '$.rarity') = 'VARCHAR' THEN json_extract_string(j, '$.rarity') END AS rarity,
    CASE WHEN json_type(j, '$.lang') = 'VARCHAR' THEN json_extract_string(j, '$.lang') END AS lang,
    CASE WHEN json_type(j, '$.released_at') = 'VARCHAR' THEN json_extract_string(j, '$.released_at') END AS released_at,
    CASE WHEN json_type(j, '$.oracle_id') = 'VARCHAR' THEN json_extract_string(j, '$.oracle_id') END AS oracle_id,
    is_obj AND NOT json_exists(j, '$.name') AS no_name,
    is_obj AND NOT json_exists(j, '$.id') AS no_id,
    is_obj AND NOT json_exists(j, '$.collector_number') AS no_collector_number,
    is_obj AND NOT json_exists(j, '$.set') AS no_set,
    is_obj AND NOT json_exists(j, '$.rarity') AS no_rarity,
    json_type(j, '$.prices') AS pt,
    CASE WHEN json_type(j, '$.prices') = 'OBJECT' THEN json_type(j, '$.prices.usd') END AS ut,
    CASE WHEN json_type(j, '$.prices') = 'OBJECT' THEN json_extract_string(j, '$.prices.usd') END AS ustr
  FROM jj),
cls AS (
  SELECT *,
    coalesce(pt = 'OBJECT' AND ut IS NOT NULL AND ut <> 'NULL', false) AS priced,
    CASE WHEN ut = 'VARCHAR' AND regexp_full_match(ustr, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
              THEN TRY_CAST(trim(ustr, E' \t\n\r\f\x0B') AS DOUBLE)
         WHEN ut IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN TRY_CAST(ustr AS DOUBLE) END AS usd_raw
  FROM dec),
rsn AS (
  SELECT *, CASE WHEN isfinite(usd_raw) THEN usd_raw END AS usd,
    CASE WHEN pt IS NOT NULL AND pt NOT IN ('NULL', 'OBJECT') THEN 'bad_prices'
         WHEN priced AND no_name THEN 'missing_name'
         WHEN priced AND no_id THEN 'missing_id'
         WHEN priced AND no_collector_number THEN 'missing_collector_number'
         WHEN priced AND no_set THEN 'missing_set'
         WHEN priced AND no_rarity THEN 'missing_rarity'
         WHEN priced AND NOT coalesce(isfinite(usd_raw), false) THEN 'bad_usd' END AS reason
  FROM cls),
good AS (SELECT r.* FROM rsn r JOIN health h ON h.snapshot_id = r.snapshot_id WHERE NOT h.corrupt),
acc AS (SELECT * FROM good WHERE priced AND reason IS NULL),
ps AS (
  SELECT snapshot_id, strftime(strptime(snapshot_id, '%Y%m%dT%H%M%S'), '%d/%m/%Y, %H:%M:%S') AS timestamp,
         name, id, collector_number, set, rarity, usd FROM acc),
lg AS (SELECT *, try_strptime(timestamp, '%d/%m/%Y, %H:%M:%S') AS ts0 FROM price_log),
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
  FROM lg2 WHERE NOT is_header AND NOT is_cut AND oat IS NOT NULL AND isfinite(u0)),
bag AS (
  SELECT snapshot_id, observed_at, name, id, collector_number, set, rarity, usd, 'log' AS source FROM imp
  UNION ALL
  SELECT snapshot_id, strptime(snapshot_id, '%Y%m%dT%H%M%S') AS observed_at, name, id, collector_number, set, rarity, usd,
         'bulk' AS source FROM acc),
hist AS (SELECT DISTINCT * FROM bag),
obs AS (SELECT *, CAST(observed_at AS DATE) AS date FROM hist WHERE id IS NOT NULL AND usd IS NOT NULL),
dm AS (SELECT id, date, max(observed_at) AS last_at, count(DISTINCT observed_at) AS runs FROM obs GROUP BY id, date),
closes AS (
  SELECT o.id, o.date, max(o.usd) FILTER (WHERE o.observed_at = m.last_at) AS usd, m.last_at AS observed_at,
         CAST(m.runs AS INT) AS runs
  FROM obs o JOIN dm m ON m.id = o.id AND m.date = o.date
  GROUP BY o.id, o.date, m.last_at, m.runs),
chg AS (
  SELECT id, date, prev_date, prev_usd, usd, usd - prev_usd AS change,
         CASE WHEN prev_usd <> 0 THEN (usd - prev_usd) / prev_usd END AS pct
  FROM (SELECT id, date, usd, lag(date) OVER w AS prev_date, lag(usd) OVER w AS prev_usd
        FROM closes WINDOW w AS (PARTITION BY id ORDER BY date))
  WHERE prev_date IS NOT NULL),
latest AS (
  SELECT id, observed_at, usd, name, set, rarity FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY observed_at DESC, usd DESC, CASE WHEN source = 'bulk' THEN 0 ELSE 1 END,
                                 name ASC NULLS FIRST, set ASC NULLS FIRST, rarity ASC NULLS FIRST) AS rn
    FROM obs) WHERE rn = 1)
SELECT * FROM bag
