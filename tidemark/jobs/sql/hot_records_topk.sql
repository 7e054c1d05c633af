WITH c AS (SELECT id, count(*) AS rows FROM source_rows WHERE id IS NOT NULL GROUP BY id),
t AS (SELECT count(*) AS total FROM source_rows WHERE id IS NOT NULL)
SELECT CAST(rank AS INTEGER) AS rank, id, rows, rows / total AS share FROM (
  SELECT id, rows, row_number() OVER (ORDER BY rows DESC, id ASC) AS rank FROM c
), t WHERE rank <= 10
