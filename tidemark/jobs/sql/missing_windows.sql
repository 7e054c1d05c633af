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
), last AS (SELECT object_id, max(tick) AS lt FROM typed WHERE status = 1 GROUP BY object_id),
ticks AS (
  SELECT o.id AS object_id, o.extraction_timezone AS z,
         unnest(generate_series(o.extraction_start, last.lt, o.extraction_interval * INTERVAL 1 SECOND)) AS tick
  FROM extraction_objects o JOIN last ON last.object_id = o.id
  WHERE o.extraction_interval > 0 AND o.extraction_start <= last.lt
), expected AS (SELECT DISTINCT object_id, timezone(CASE WHEN z IN (SELECT name FROM pg_timezone_names()) THEN z ELSE 'UTC' END, tick AT TIME ZONE 'UTC') AS window_start FROM ticks)
SELECT e.object_id, e.window_start FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM typed t WHERE t.status = 1 AND t.object_id = e.object_id AND t.window_start = e.window_start)
