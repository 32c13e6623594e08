-- Every landing, marking the counted one of each (snapshot_id, shard) and the number of copies.
SELECT file_id, snapshot_id, shard, landed_at,
  row_number() OVER (PARTITION BY snapshot_id, shard ORDER BY landed_at, file_id) = 1 AS kept,
  count(*) OVER (PARTITION BY snapshot_id, shard) AS copies
FROM landed_files
