SELECT id, code, option, description, value, rate, created_at, updated_at, status, CAST(updated_at AS DATE) AS date FROM source_rows
WHERE updated_at >= TIMESTAMP '2023-10-01' AND updated_at < TIMESTAMP '2023-11-01'
UNION ALL
SELECT id, code, option, description, value, rate, created_at, updated_at, status, CAST(updated_at AS DATE) AS date FROM source_rows
WHERE updated_at >= TIMESTAMP '2023-10-31' AND updated_at < TIMESTAMP '2023-12-01'
