-- Reference result of dedupe_last (DuckDB over the raw line tables).
WITH
{typed_inputs}
SELECT student_id, student_name, campus_id, parent_phone, facilitator_email, row_id, copies FROM deduped
