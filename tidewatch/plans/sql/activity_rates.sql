-- Reference result of activity_rates (DuckDB over the raw line tables).
WITH
{typed_inputs},
{scores}
SELECT student_id, attendance_rate, avg_practice_questions FROM scored
