-- Reference result of resent_metric_lines (DuckDB over the raw line tables).
WITH
{typed_inputs}
SELECT student_id, metric_date, session_attended_min, practice_questions, count(*)::BIGINT AS copies, min(row_id) AS first_row_id
  FROM metric_rows GROUP BY ALL HAVING count(*) > 1
