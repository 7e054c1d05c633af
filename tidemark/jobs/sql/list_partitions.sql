SELECT DISTINCT 'date=' || strftime(updated_at, '%Y-%m-%d') AS partition FROM source_rows WHERE updated_at IS NOT NULL
