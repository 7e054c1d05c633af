SELECT CASE WHEN date_diff('day', CAST(created_at AS DATE), DATE '2023-11-15') = 0 THEN 'today'
            WHEN date_diff('day', CAST(created_at AS DATE), DATE '2023-11-15') BETWEEN 1 AND 6 THEN 'week'
            ELSE 'month' END AS tier, id, code, option, description, value, rate, created_at, updated_at, status
FROM source_rows
WHERE (date_diff('day', CAST(created_at AS DATE), DATE '2023-11-15') = 0 AND created_at < TIMESTAMP '2023-11-15 12:00:00')
   OR date_diff('day', CAST(created_at AS DATE), DATE '2023-11-15') BETWEEN 1 AND 29
