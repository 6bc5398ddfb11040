-- Reference result of typed_metrics (DuckDB over the raw line tables).
WITH
{typed_inputs}
SELECT _ord, student_id, metric_date, session_attended_min, practice_questions FROM typed_metrics
