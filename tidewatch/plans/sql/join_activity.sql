-- Reference result of join_activity (DuckDB over the raw line tables).
WITH
{typed_inputs}
SELECT student_id, student_name, campus_id, parent_phone, facilitator_email, session_total_min, practice_total_q, attendance_days, daily_session_series, daily_practice_series, daily_dates FROM profile
