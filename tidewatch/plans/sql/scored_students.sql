-- Reference result of scored_students (DuckDB over the raw line tables).
WITH
{typed_inputs},
{scores}
SELECT * EXCLUDE (_ord) FROM scored
