-- Reference result of typed_notes (DuckDB over the raw line tables).
WITH
{typed_inputs}
SELECT _ord, student_id, note_date, note_text FROM typed_notes
