-- Reference result of note_age (DuckDB over the raw line tables).
WITH
{typed_inputs},
{scores}
SELECT student_id, days_since_last_note FROM scored
