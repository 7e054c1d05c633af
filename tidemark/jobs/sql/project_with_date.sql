SELECT id, code, option, description, value, rate, created_at, updated_at, status, CAST(updated_at AS DATE) AS date
FROM source_rows
