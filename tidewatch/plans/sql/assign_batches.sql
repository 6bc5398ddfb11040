-- Reference result of assign_batches (DuckDB over the raw line tables).
WITH
{typed_inputs},
{scores}
, batches AS (SELECT student_id, campus_id, risk_level, row_number() OVER (PARTITION BY campus_id
  ORDER BY CASE WHEN risk_level = 'CRITICAL' THEN 0 ELSE 1 END, risk_score DESC, _ord) AS position
  FROM scored WHERE risk_level IN ('CRITICAL', 'HIGH')) SELECT student_id, campus_id, ((position - 1) // 10)::BIGINT AS batch_no, position::BIGINT AS position FROM batches
