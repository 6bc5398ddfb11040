-- Reference result of note_stream_latest (DuckDB): latest note per non-missing student ID.
WITH
{typed_inputs}
SELECT student_id, note_date AS latest_note_date, note_text AS latest_note_text FROM (
  SELECT *, row_number() OVER (PARTITION BY student_id
    ORDER BY note_date IS NOT NULL DESC, note_date DESC, _ord DESC) AS rn FROM typed_notes WHERE NOT id_repaired)
WHERE rn = 1
