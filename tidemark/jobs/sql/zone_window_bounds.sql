WITH t AS (SELECT DISTINCT object_id, extraction_datetime AS tick FROM batch_ledger),
l AS (
  SELECT t.object_id, t.tick, timezone(CASE WHEN o.extraction_timezone IN (SELECT name FROM pg_timezone_names()) THEN o.extraction_timezone ELSE 'UTC' END, t.tick AT TIME ZONE 'UTC') AS local_tick, o.extraction_interval AS i
  FROM t JOIN extraction_objects o ON t.object_id = o.id
)
SELECT object_id, tick, local_tick, strftime(local_tick, '%Y-%m-%d %H:%M:%S') AS start_text,
       strftime(local_tick + i * INTERVAL 1 SECOND, '%Y-%m-%d %H:%M:%S') AS end_text, strftime(local_tick, '%Y-%m-%d') AS day_text
FROM l
