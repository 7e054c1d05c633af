SELECT CAST(updated_at AS DATE) AS day, lower(trim(option)) AS option_key, count(*) AS rows,
       avg(value) FILTER (WHERE value IS NOT NULL AND NOT isnan(value) AND NOT isinf(value)) AS mean_value,
       CASE WHEN count(status) > 0 THEN count(*) FILTER (WHERE status) / count(status) END AS true_share
FROM source_rows WHERE updated_at IS NOT NULL GROUP BY 1, 2
