WITH v AS (
  SELECT id, updated_at, code, option, value, status FROM (
    SELECT *, row_number() OVER (PARTITION BY id, updated_at
                                 ORDER BY committed_at DESC NULLS LAST, code DESC NULLS LAST, option DESC NULLS LAST,
                                          value DESC NULLS LAST, status DESC NULLS LAST) AS rn
    FROM source_rows WHERE id IS NOT NULL AND updated_at IS NOT NULL
  ) WHERE rn = 1
)
SELECT id, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to,
       CAST(row_number() OVER (PARTITION BY id ORDER BY updated_at) AS INTEGER) AS version,
       lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) IS NULL AS is_current,
       code, option, value, status
FROM v
