-- Reference result of latest_note (DuckDB over the raw line tables).
WITH
{typed_inputs}
SELECT * FROM latest
