-- Reference result of model_call_plan (DuckDB over the raw line tables).
WITH
{typed_inputs},
{scores}
, batches AS (SELECT student_id, campus_id, risk_level, row_number() OVER (PARTITION BY campus_id
  ORDER BY CASE WHEN risk_level = 'CRITICAL' THEN 0 ELSE 1 END, risk_score DESC, _ord) AS position
  FROM scored WHERE risk_level IN ('CRITICAL', 'HIGH')) SELECT campus_id, count(*) FILTER (WHERE risk_level = 'CRITICAL')::BIGINT AS critical,
  count(*) FILTER (WHERE risk_level = 'HIGH')::BIGINT AS high, count(DISTINCT (position - 1) // 10)::BIGINT AS requests
  FROM batches GROUP BY campus_id
