SELECT 'updated' AS input_name, 'update' AS mode,
       (SELECT count(*) FROM source_rows WHERE updated_at >= TIMESTAMP '2023-11-01' AND updated_at < TIMESTAMP '2023-11-02') AS extracted_rows
UNION ALL
SELECT 'created', 'created', (SELECT count(*) FROM source_rows WHERE created_at < TIMESTAMP '2023-11-02'
       AND date_diff('day', CAST(created_at AS DATE), DATE '2023-11-02') BETWEEN 0 AND 29)
UNION ALL
SELECT 'no_time', 'snapshot', (SELECT count(*) FROM data_sources)
