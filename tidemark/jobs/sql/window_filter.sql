SELECT * FROM source_rows
WHERE updated_at >= TIMESTAMP '2023-11-05 00:00:00' AND updated_at < TIMESTAMP '2023-11-06 00:00:00'
