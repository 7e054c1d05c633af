WITH r AS (
  SELECT CAST(updated_at AS DATE) AS day, committed_at,
         date_trunc('hour', updated_at) + INTERVAL 1 HOUR AS e
  FROM source_rows WHERE updated_at IS NOT NULL
)
SELECT day, count(*) AS rows,
       count(*) FILTER (WHERE committed_at >= e) AS late_rows,
       max(CASE WHEN committed_at >= e THEN CAST(floor(date_diff('microsecond', e, committed_at) / 1000000) AS BIGINT) END) AS max_lateness_seconds
FROM r GROUP BY day
