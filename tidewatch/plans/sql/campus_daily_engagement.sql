-- Reference result of campus_daily_engagement (DuckDB over the raw line tables).
WITH
{typed_inputs}
SELECT r.campus_id, m.metric_date, count(DISTINCT CASE WHEN m.session_attended_min > 0 THEN m.student_id END)::BIGINT AS active_students,
  sum(m.session_attended_min) AS total_minutes, sum(m.practice_questions) AS total_questions
  FROM typed_metrics m JOIN typed_roster r ON r.student_id = m.student_id
  WHERE m.metric_date IS NOT NULL AND r.campus_id IS NOT NULL GROUP BY r.campus_id, m.metric_date
