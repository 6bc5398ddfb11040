-- Reference result of windowed_scores (DuckDB): scores counting only metric lines dated in
-- the fourteen days before as_of.
WITH
{typed_inputs},
wmetrics AS (
  SELECT * FROM typed_metrics
  WHERE metric_date BETWEEN DATE '{as_of}' - INTERVAL 14 DAY AND DATE '{as_of}' - INTERVAL 1 DAY),
wactivity AS (
  SELECT student_id, sum(session_attended_min) AS session_total_min, sum(practice_questions) AS practice_total_q,
    count(*) FILTER (WHERE session_attended_min > 0) AS attendance_days,
    list(session_attended_min ORDER BY _ord) AS daily_session_series,
    list(practice_questions ORDER BY _ord) AS daily_practice_series,
    list(metric_date ORDER BY _ord) AS daily_dates
  FROM wmetrics GROUP BY student_id),
wprofile AS (
  SELECT r.student_id, r.student_name, r.campus_id, r.parent_phone, r.facilitator_email,
    coalesce(a.session_total_min, 0.0) AS session_total_min, coalesce(a.practice_total_q, 0.0) AS practice_total_q,
    coalesce(a.attendance_days, 0)::BIGINT AS attendance_days,
    a.daily_session_series, a.daily_practice_series, a.daily_dates,
    n.latest_note_date, n.latest_note_text, r._ord
  FROM typed_roster r LEFT JOIN wactivity a USING (student_id) LEFT JOIN latest n USING (student_id)),
{scores:wprofile}
SELECT student_id, attendance_days, risk_score, risk_level, trend_direction FROM scored
