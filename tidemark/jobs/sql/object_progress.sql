WITH m AS (SELECT object_id, max(extraction_datetime) AS last_tick FROM batch_ledger GROUP BY object_id)
SELECT o.id AS object_id, o.name, m.last_tick,
       CASE WHEN m.last_tick IS NOT NULL THEN m.last_tick + o.extraction_interval * INTERVAL 1 SECOND ELSE o.extraction_start END AS next_tick
FROM extraction_objects o LEFT JOIN m ON m.object_id = o.id
