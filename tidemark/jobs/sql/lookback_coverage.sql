WITH r AS (
  SELECT committed_at, date_trunc('hour', updated_at) + INTERVAL 1 HOUR AS e
  FROM source_rows WHERE updated_at IS NOT NULL
)
SELECT CAST(p AS INTEGER) AS lookback_windows, count(*) AS rows,
       count(*) FILTER (WHERE committed_at < e + (p - 1) * INTERVAL 1 HOUR) AS captured,
       count(*) - count(*) FILTER (WHERE committed_at < e + (p - 1) * INTERVAL 1 HOUR) AS missed,
       count(*) FILTER (WHERE committed_at < e + (p - 1) * INTERVAL 1 HOUR) / count(*) AS captured_share
FROM r, range(1, 5) t(p) GROUP BY p
