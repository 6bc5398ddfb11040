-- Reference result of typed_roster (DuckDB over the raw line tables).
WITH
{typed_inputs}
SELECT * FROM typed_roster
