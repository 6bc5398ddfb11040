-- Reference result of overall_kpis (DuckDB over the raw line tables).
WITH
{typed_inputs},
{scores}
SELECT total, critical, high,
  CASE WHEN total > 0 THEN CAST(printf('%.1f', (critical + high)::DOUBLE / total::DOUBLE * 100.0) AS DOUBLE) ELSE 0.0 END AS coverage, campuses FROM (
  SELECT count(*)::BIGINT AS total, count(*) FILTER (WHERE risk_level = 'CRITICAL')::BIGINT AS critical,
  count(*) FILTER (WHERE risk_level = 'HIGH')::BIGINT AS high, count(DISTINCT campus_id)::BIGINT AS campuses FROM scored)
