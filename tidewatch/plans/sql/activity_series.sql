-- Reference result of activity_series (DuckDB over the raw line tables).
WITH
{typed_inputs}
SELECT student_id, daily_session_series, daily_practice_series, daily_dates FROM activity
