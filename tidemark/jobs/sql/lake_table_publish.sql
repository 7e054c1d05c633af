SELECT CAST(updated_at AS DATE) AS date, count(*) AS row_count FROM source_rows WHERE updated_at IS NOT NULL GROUP BY 1
