SELECT w AS window_start, w + INTERVAL 1 DAY AS window_end, count(s.updated_at) AS extracted_rows
FROM generate_series(TIMESTAMP '2023-10-01', TIMESTAMP '2023-11-30', INTERVAL 1 DAY) g(w)
LEFT JOIN source_rows s ON s.updated_at >= w AND s.updated_at < w + INTERVAL 1 DAY
GROUP BY w
