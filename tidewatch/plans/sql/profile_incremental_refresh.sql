-- Reference result of profile_incremental_refresh: the profile over all lines (DuckDB).
WITH
{typed_inputs}
SELECT * EXCLUDE (_ord) FROM profile
