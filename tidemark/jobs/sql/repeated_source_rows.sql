SELECT id, code, option, description, value, rate, created_at, updated_at, status, committed_at, count(*) AS copies
FROM source_rows
GROUP BY id, code, option, description, value, rate, created_at, updated_at, status, committed_at
HAVING count(*) > 1
