SELECT object_id, max(extraction_datetime) AS last_tick, count(*) AS batches FROM batch_ledger GROUP BY object_id
