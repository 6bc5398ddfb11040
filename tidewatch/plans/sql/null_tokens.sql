-- Reference result of null_tokens (DuckDB over the raw line tables).
WITH
{typed_inputs}
SELECT row_id, student_id, metric_date, session_attended_min, practice_questions FROM tok_metrics
