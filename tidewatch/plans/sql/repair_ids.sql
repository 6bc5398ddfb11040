-- Reference result of repair_ids (DuckDB over the raw line tables).
WITH
{typed_inputs}
SELECT source, col AS "column", row_id, raw_value, assigned FROM placeholders
