WITH r AS (SELECT DISTINCT * FROM load_outcomes WHERE succeeded IS NOT NULL),
agg AS (
  SELECT batch_id, count(*) AS n,
         arg_max(struct_pack(x := extracted_rows,
                             e := round_even(date_diff('microsecond', read_started_at, read_finished_at) / 1000000.0, 3),
                             l := round_even(date_diff('microsecond', read_finished_at, write_finished_at) / 1000000.0, 3)),
                 struct_pack(a := read_started_at, b := outcome_id)) FILTER (WHERE succeeded) AS win
  FROM r GROUP BY batch_id
)
SELECT b.id AS batch_id,
       CAST(CASE WHEN agg.win IS NOT NULL THEN 1 ELSE b.extraction_status END AS SMALLINT) AS status,
       CAST(b.number_of_extraction_attempts + coalesce(agg.n, 0) AS INTEGER) AS attempts,
       CASE WHEN agg.win IS NOT NULL THEN agg.win.x ELSE TRY_CAST(json_extract_string(b.extraction_metrics, '$.extracted_rows') AS BIGINT) END AS extracted_rows,
       CASE WHEN agg.win IS NOT NULL THEN agg.win.e ELSE TRY_CAST(json_extract_string(b.extraction_metrics, '$.extraction_time') AS DOUBLE) END AS extraction_time,
       CASE WHEN agg.win IS NOT NULL THEN agg.win.l ELSE TRY_CAST(json_extract_string(b.extraction_metrics, '$.load_time') AS DOUBLE) END AS load_time
FROM batch_ledger b LEFT JOIN agg ON agg.batch_id = b.id
