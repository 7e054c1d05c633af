WITH k AS (
  SELECT id, name, json_extract_string(storage, '$.uri_scheme') AS scheme, json_extract_string(storage, '$.bucket') AS bucket,
         coalesce(json_keys(json_extract(storage, '$.object_path')), []) AS segs
  FROM extraction_objects
), p AS (SELECT id, scheme, bucket, CASE WHEN len(segs) > 0 THEN array_to_string(segs, '/') || '/' || name ELSE name END AS prefix_path FROM k)
SELECT id AS object_id, scheme || '://' || bucket || '/' || prefix_path AS storage_path, prefix_path FROM p
