SELECT d AS date, (SELECT count(*) FROM source_rows WHERE CAST(updated_at AS DATE) = d) AS row_count
FROM (VALUES (DATE '2023-11-01'), (DATE '2023-11-02'), (DATE '2023-12-25')) t(d)
