-- Reference result of risk_score (DuckDB over the raw line tables).
WITH
{typed_inputs},
{scores}
SELECT student_id, risk_score, risk_level, recommended_action FROM scored
