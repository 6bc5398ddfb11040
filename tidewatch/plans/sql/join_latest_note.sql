-- Reference result of join_latest_note (DuckDB over the raw line tables).
WITH
{typed_inputs}
SELECT student_id, student_name, campus_id, parent_phone, facilitator_email, latest_note_date, latest_note_text FROM profile
