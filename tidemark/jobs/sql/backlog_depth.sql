WITH typed AS (
  SELECT id AS batch_id, object_id, extraction_datetime AS tick,
    CASE WHEN regexp_full_match(json_extract_string(metadata, '$.parameters.datetime.start'), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
         THEN TRY_CAST(replace(json_extract_string(metadata, '$.parameters.datetime.start'), 'T', ' ') AS TIMESTAMP) END AS window_start,
    CASE WHEN regexp_full_match(json_extract_string(metadata, '$.parameters.datetime.end'), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
         THEN TRY_CAST(replace(json_extract_string(metadata, '$.parameters.datetime.end'), 'T', ' ') AS TIMESTAMP) END AS window_end,
    json_extract_string(metadata, '$.parameters.prefix_path') AS prefix_path,
    json_extract_string(metadata, '$.parameters.storage_path') AS storage_path,
    extraction_status AS status, number_of_extraction_attempts AS attempts,
    TRY_CAST(json_extract_string(extraction_metrics, '$.extracted_rows') AS BIGINT) AS extracted_rows,
    TRY_CAST(json_extract_string(extraction_metrics, '$.extraction_time') AS DOUBLE) AS extraction_time,
    TRY_CAST(json_extract_string(extraction_metrics, '$.load_time') AS DOUBLE) AS load_time
  FROM batch_ledger
), ctx AS (
  SELECT t.*, o.name AS object_name, s.id AS source_id, s.name AS source_name, s.type AS source_type,
         o.number_of_extraction_attempts AS attempt_limit, o.extraction_interval AS interval_seconds
  FROM typed t JOIN extraction_objects o ON t.object_id = o.id JOIN data_sources s ON o.data_source_id = s.id
)
SELECT o.id AS object_id, o.name, coalesce(q.queued, 0) AS queued, q.oldest_tick, q.newest_tick,
       CAST(floor(date_diff('microsecond', q.oldest_tick, TIMESTAMP '2023-12-01 00:00:00') / 1000000) AS BIGINT) AS max_wait_seconds
FROM extraction_objects o LEFT JOIN (
  SELECT object_id, count(*) AS queued, min(tick) AS oldest_tick, max(tick) AS newest_tick
  FROM ctx WHERE source_type = 'database' AND status = 0 AND attempts < attempt_limit
    AND tick <= TIMESTAMP '2023-12-01 00:00:00' - interval_seconds * INTERVAL 1 SECOND
  GROUP BY object_id
) q ON q.object_id = o.id
