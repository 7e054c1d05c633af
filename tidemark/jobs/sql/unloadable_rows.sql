SELECT CAST(committed_at AS DATE) AS commit_day,
       count(*) FILTER (WHERE updated_at IS NULL) AS null_update,
       count(*) FILTER (WHERE updated_at < created_at) AS update_before_create,
       count(*) FILTER (WHERE committed_at < updated_at) AS committed_before_update
FROM source_rows
WHERE updated_at IS NULL OR updated_at < created_at OR committed_at < updated_at
GROUP BY 1
