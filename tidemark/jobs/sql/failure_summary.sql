WITH r AS (SELECT DISTINCT * FROM load_outcomes)
SELECT CAST(read_started_at AS DATE) AS day, error_message, count(*) AS failures, count(DISTINCT batch_id) AS batches
FROM r WHERE succeeded = false GROUP BY 1, 2
