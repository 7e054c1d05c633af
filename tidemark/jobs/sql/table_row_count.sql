SELECT count(*) AS row_count FROM source_rows WHERE updated_at IS NOT NULL
