-- Reference result of activity_totals (DuckDB over the raw line tables).
WITH
{typed_inputs}
SELECT student_id, session_total_min, practice_total_q, attendance_days::BIGINT AS attendance_days FROM activity
