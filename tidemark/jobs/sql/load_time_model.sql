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
), d AS (
  SELECT object_id, CAST(extracted_rows AS DOUBLE) AS x, load_time AS y FROM typed
  WHERE status = 1 AND extracted_rows IS NOT NULL AND load_time IS NOT NULL
), f AS (
  SELECT object_id, count(*) AS n, count(DISTINCT x) AS xs, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
         var_pop(y) AS vy, avg(x) AS mx, avg(y) AS my FROM d GROUP BY object_id
), r AS (
  SELECT d.object_id, sum(power(d.y - (f.intercept + f.slope * d.x), 2)) AS ssr, sum(power(d.y - f.my, 2)) AS sst
  FROM d JOIN f ON d.object_id = f.object_id GROUP BY d.object_id
)
SELECT f.object_id, n, intercept, slope, CASE WHEN vy > 0 THEN 1 - ssr / sst END AS r2
FROM f JOIN r ON f.object_id = r.object_id WHERE xs >= 2
