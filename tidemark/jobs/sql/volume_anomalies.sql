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
), s AS (
  SELECT batch_id, object_id, window_start, extracted_rows,
    count(*) OVER w AS n, avg(extracted_rows) OVER w AS mean, stddev_pop(extracted_rows) OVER w AS sd
  FROM typed WHERE status = 1 AND extracted_rows IS NOT NULL
  WINDOW w AS (PARTITION BY object_id ORDER BY window_start, batch_id ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
)
SELECT batch_id, object_id, window_start, extracted_rows, mean, sd FROM s
WHERE n = 24 AND ((sd > 0 AND abs(extracted_rows - mean) > 3 * sd) OR (sd = 0 AND extracted_rows <> mean))
