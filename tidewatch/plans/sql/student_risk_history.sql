-- Reference result of student_risk_history (DuckDB over the raw line tables).
WITH
{typed_inputs},
snapshot_days AS (
  SELECT unnest(generate_series(DATE '2026-05-12', DATE '2026-05-25', INTERVAL 1 DAY))::DATE AS snapshot_date),
{snapshot_scores}
SELECT student_id, list(snapshot_date ORDER BY snapshot_date) AS snapshot_dates,
  list(risk_score ORDER BY snapshot_date) AS risk_scores, list(risk_level ORDER BY snapshot_date) AS risk_levels
FROM snapshots GROUP BY student_id
