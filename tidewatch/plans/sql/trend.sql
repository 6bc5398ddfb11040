-- Reference result of trend (DuckDB over the raw line tables).
WITH
{typed_inputs},
{scores}
SELECT student_id, trend_component, trend_direction FROM scored
