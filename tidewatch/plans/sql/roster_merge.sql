-- Reference result of roster_merge: the clean roster over all lines (DuckDB).
WITH
{typed_inputs}
SELECT * FROM typed_roster
