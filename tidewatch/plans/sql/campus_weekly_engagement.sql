-- Reference result of campus_weekly_engagement (DuckDB over the raw line tables).
WITH
{typed_inputs},
weekly AS (
  SELECT r.campus_id, date_trunc('week', m.metric_date)::DATE AS week_start,
    count(DISTINCT CASE WHEN m.session_attended_min > 0 THEN m.student_id END)::BIGINT AS active_students,
    sum(m.session_attended_min) AS total_minutes, sum(m.practice_questions) AS total_questions
  FROM typed_metrics m JOIN typed_roster r ON r.student_id = m.student_id
  WHERE m.metric_date IS NOT NULL AND r.campus_id IS NOT NULL
  GROUP BY 1, 2)
SELECT w.*, (w.active_students - p.active_students)::BIGINT AS active_change
FROM weekly w LEFT JOIN weekly p ON p.campus_id = w.campus_id AND p.week_start = w.week_start - 7
