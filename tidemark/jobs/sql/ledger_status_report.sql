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
), per AS (
  SELECT t.object_id,
    count(*) FILTER (WHERE t.status = 1) AS loaded,
    count(*) FILTER (WHERE t.status = 0) AS pending,
    count(*) FILTER (WHERE t.status = 0 AND t.attempts >= o.number_of_extraction_attempts) AS exhausted,
    CAST(sum(t.extracted_rows) FILTER (WHERE t.status = 1) AS BIGINT) AS loaded_rows,
    min(t.window_start) FILTER (WHERE t.status = 1) AS first_loaded,
    max(t.window_start) FILTER (WHERE t.status = 1) AS last_loaded
  FROM typed t JOIN extraction_objects o ON t.object_id = o.id GROUP BY t.object_id
)
SELECT o.id AS object_id, o.name, coalesce(loaded, 0) AS loaded, coalesce(pending, 0) AS pending,
       coalesce(exhausted, 0) AS exhausted, coalesce(loaded_rows, 0) AS loaded_rows, first_loaded, last_loaded
FROM extraction_objects o LEFT JOIN per ON per.object_id = o.id
