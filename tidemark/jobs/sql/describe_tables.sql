SELECT * FROM (VALUES
  ('source_lake', 'id', 'varchar(36)', false), ('source_lake', 'code', 'bigint', false),
  ('source_lake', 'option', 'char(8)', false), ('source_lake', 'description', 'string', false),
  ('source_lake', 'value', 'double', false), ('source_lake', 'rate', 'double', false),
  ('source_lake', 'created_at', 'timestamp_ntz', false), ('source_lake', 'updated_at', 'timestamp_ntz', false),
  ('source_lake', 'status', 'boolean', false), ('source_lake', 'date', 'date', true),
  ('source_snapshots', 'id', 'bigint', false), ('source_snapshots', 'name', 'string', false),
  ('source_snapshots', 'type', 'string', false), ('source_snapshots', 'metadata', 'string', false),
  ('source_snapshots', 'extraction_date', 'date', true)
) t(table_name, column_name, data_type, is_partition)
