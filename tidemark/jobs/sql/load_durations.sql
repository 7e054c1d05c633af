SELECT DISTINCT outcome_id, batch_id,
  round_even(date_diff('microsecond', read_started_at, read_finished_at) / 1000000.0, 3) AS extraction_time,
  round_even(date_diff('microsecond', read_finished_at, write_finished_at) / 1000000.0, 3) AS load_time
FROM load_outcomes
