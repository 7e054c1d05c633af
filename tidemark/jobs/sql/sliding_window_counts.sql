SELECT w AS window_start, w + INTERVAL 3 HOUR AS window_end, count(s.updated_at) AS rows, count(DISTINCT s.id) AS records
FROM generate_series(TIMESTAMP '2023-10-01 00:00:00', TIMESTAMP '2023-11-30 21:00:00', INTERVAL 1 HOUR) g(w)
LEFT JOIN source_rows s ON s.updated_at >= w AND s.updated_at < w + INTERVAL 3 HOUR
GROUP BY w
