SELECT submission_id, CAST(i - 1 AS INTEGER) AS object_index, name AS source_name, type AS source_type,
  o.name AS object_name, o.extraction_start, o.extraction_end, o.extraction_interval, o.extraction_period,
  o.extraction_timezone, o.number_of_extraction_attempts, o.data_file_format, nullif(o.data_file_schema, '') AS data_file_schema,
  o.storage.uri_scheme AS uri_scheme, o.storage.bucket AS bucket, list_transform(o.storage.object_path, lambda x: x.key) AS object_path,
  o.metadata.query AS query, o.metadata.array_size AS array_size, o.metadata.partition_by AS partition_by
FROM (SELECT *, unnest(objects) AS o, unnest(generate_series(1, len(objects))) AS i FROM config_documents)
