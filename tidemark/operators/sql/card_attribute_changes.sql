-- Field changes between consecutive snapshots.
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
mem AS (SELECT * FROM good WHERE is_obj AND id IS NOT NULL),
rep AS (
  SELECT snapshot_id, id, arg_min(name, (file_id, pos)) AS name, arg_min(set, (file_id, pos)) AS set,
    arg_min(collector_number, (file_id, pos)) AS collector_number, arg_min(rarity, (file_id, pos)) AS rarity,
    bool_or(priced AND reason IS NULL) AS priced
  FROM mem GROUP BY snapshot_id, id),
ord AS (SELECT snapshot_id, lag(snapshot_id) OVER (ORDER BY snapshot_id) AS prev_snapshot_id
        FROM (SELECT DISTINCT snapshot_id FROM mem))
SELECT o.snapshot_id, r.id, f.field, f.old, f.new
FROM ord o JOIN rep r ON r.snapshot_id = o.snapshot_id JOIN rep p ON p.snapshot_id = o.prev_snapshot_id AND p.id = r.id,
  unnest([{'field': 'name', 'old': p.name, 'new': r.name}, {'field': 'set', 'old': p.set, 'new': r.set},
          {'field': 'collector_number', 'old': p.collector_number, 'new': r.collector_number},
          {'field': 'rarity', 'old': p.rarity, 'new': r.rarity}]) AS t(f)
WHERE f.old IS DISTINCT FROM f.new
