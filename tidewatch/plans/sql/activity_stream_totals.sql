-- Reference result of activity_stream_totals (DuckDB): totals over all metric lines, with
-- placeholders numbered over the metric lines alone.
WITH
{typed_inputs},
metric_ph AS (
  SELECT row_id, printf('UNKNOWN_%03d', row_number() OVER (ORDER BY row_id)) AS assigned
  FROM tok_metrics WHERE student_id IS NULL OR regexp_matches(student_id, '^\s*$'))
SELECT coalesce(p.assigned, m.student_id) AS student_id, sum(m.session_attended_min) AS session_total_min,
  sum(m.practice_questions) AS practice_total_q, count(*) FILTER (WHERE m.session_attended_min > 0)::BIGINT AS attendance_days
FROM typed_metrics m LEFT JOIN metric_ph p ON p.row_id = m._ord
GROUP BY 1
