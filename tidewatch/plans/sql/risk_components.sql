-- Reference result of risk_components (DuckDB over the raw line tables).
WITH
{typed_inputs},
{scores}
SELECT student_id, attendance_component, practice_component, notes_component FROM scored
