WITH loaded AS (
  SELECT id AS batch_id, object_id, extraction_datetime AS tick,
         try_cast(metadata->'$.parameters.datetime'->>'start' AS TIMESTAMP) AS window_start,
         CAST(extraction_metrics->>'extracted_rows' AS BIGINT) AS rows_loaded
  FROM batch_ledger WHERE extraction_status = 1
), last AS (
  SELECT object_id, window_start, batch_id, rows_loaded FROM loaded
  WHERE rows_loaded IS NOT NULL AND window_start IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY object_id, window_start ORDER BY tick DESC, batch_id DESC) = 1
)
SELECT *, rows_loaded / nullif(median_rows, 0) AS ratio, rows_loaded > 5 * median_rows AS skewed
FROM (SELECT *, CAST(median(rows_loaded) OVER (PARTITION BY object_id) AS DOUBLE) AS median_rows FROM last)
