-- Reference result of facilitator_digest (DuckDB over the raw line tables).
WITH
{typed_inputs},
{scores}
SELECT facilitator_email, count(*) FILTER (WHERE risk_level = 'CRITICAL')::BIGINT AS critical,
  count(*) FILTER (WHERE risk_level = 'HIGH')::BIGINT AS high, list(student_id ORDER BY campus_id, rank) AS student_ids FROM (
  SELECT *, row_number() OVER (PARTITION BY campus_id ORDER BY risk_score DESC, _ord) AS rank FROM scored WHERE campus_id IS NOT NULL)
  WHERE risk_level IN ('CRITICAL', 'HIGH') AND facilitator_email IS NOT NULL GROUP BY facilitator_email
