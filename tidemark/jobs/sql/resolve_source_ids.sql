SELECT c.submission_id, CAST(c.i - 1 AS INTEGER) AS object_index, c.o.name AS object_name, s.id AS data_source_id
FROM (SELECT *, unnest(objects) AS o, unnest(generate_series(1, len(objects))) AS i FROM config_documents) c
JOIN data_sources s ON s.name = c.name
