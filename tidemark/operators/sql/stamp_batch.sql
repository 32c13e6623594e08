-- The observation time of each landed snapshot and its day-first text.
SELECT DISTINCT snapshot_id,
  strptime(snapshot_id, '%Y%m%dT%H%M%S') AS observed_at,
  strftime(strptime(snapshot_id, '%Y%m%dT%H%M%S'), '%d/%m/%Y, %H:%M:%S') AS timestamp
FROM landed_files
