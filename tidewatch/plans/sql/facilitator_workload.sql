-- Reference result of facilitator_workload (DuckDB over the raw line tables).
SELECT m.facilitator_email, count(*)::BIGINT AS at_risk_students,
  count(DISTINCT (coalesce(b.campus_id, ''), b.batch_no))::BIGINT AS batches,
  count(*) FILTER (WHERE m.generated_by = 'llm')::BIGINT AS generated_messages,
  count(*) FILTER (WHERE m.generated_by = 'template')::BIGINT AS template_messages
FROM ({query:merge_messages}) m
LEFT JOIN ({query:assign_batches}) b USING (student_id)
WHERE m.risk_level IN ('CRITICAL', 'HIGH') AND m.facilitator_email IS NOT NULL
GROUP BY m.facilitator_email
