-- Reference result of student_profile (DuckDB over the raw line tables).
WITH
{typed_inputs}
SELECT * EXCLUDE (_ord) FROM profile
