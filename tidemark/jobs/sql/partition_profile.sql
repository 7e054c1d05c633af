SELECT CAST(updated_at AS DATE) AS date, count(*) AS rows, count(DISTINCT id) AS records,
       count(*) FILTER (WHERE id IS NULL) AS null_ids,
       count(*) FILTER (WHERE option IS NULL) AS null_options,
       count(*) FILTER (WHERE value IS NULL OR isnan(value) OR isinf(value)) AS bad_values,
       min(updated_at) AS first_update, max(updated_at) AS last_update
FROM source_rows GROUP BY 1
