-- Reference result of daily_risk_snapshots (DuckDB over the raw line tables).
WITH
{typed_inputs},
snapshot_days AS (
  SELECT unnest(generate_series(DATE '2026-05-12', DATE '2026-05-25', INTERVAL 1 DAY))::DATE AS snapshot_date),
{snapshot_scores}
SELECT snapshot_date, student_id, risk_score, risk_level FROM snapshots
