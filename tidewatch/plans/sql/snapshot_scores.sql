-- Scores per snapshot day (DuckDB): for each day of `snapshot_days`, only metric and note
-- lines loaded before that day's midnight (UTC), scored with the day as as_of.
day_metrics AS (
  SELECT s.snapshot_date, m.* FROM snapshot_days s
  JOIN typed_metrics m ON m.loaded_at < timezone('UTC', s.snapshot_date::TIMESTAMP)),
day_activity AS (
  SELECT snapshot_date, student_id, sum(session_attended_min) AS session_total_min,
    sum(practice_questions) AS practice_total_q,
    count(*) FILTER (WHERE session_attended_min > 0)::BIGINT AS attendance_days,
    list(session_attended_min ORDER BY _ord) AS series
  FROM day_metrics GROUP BY ALL),
day_latest AS (
  SELECT snapshot_date, student_id, note_date AS latest_note_date FROM (
    SELECT s.snapshot_date, n.*, row_number() OVER (PARTITION BY s.snapshot_date, n.student_id
      ORDER BY n.note_date IS NOT NULL DESC, n.note_date DESC, n._ord DESC) AS rn
    FROM snapshot_days s JOIN typed_notes n ON n.loaded_at < timezone('UTC', s.snapshot_date::TIMESTAMP))
  WHERE rn = 1),
day_profile AS (
  SELECT s.snapshot_date, r.student_id, coalesce(a.attendance_days, 0) AS attendance_days,
    coalesce(a.practice_total_q, 0.0) AS practice_total_q, a.series, len(a.series) AS _n,
    least(len(a.series), 11) AS _hn, l.latest_note_date
  FROM snapshot_days s CROSS JOIN typed_roster r
  LEFT JOIN day_activity a ON a.snapshot_date = s.snapshot_date AND a.student_id = r.student_id
  LEFT JOIN day_latest l ON l.snapshot_date = s.snapshot_date AND l.student_id = r.student_id),
day_parts AS (
  SELECT *,
    least(greatest((1.0 - attendance_days::DOUBLE / 14.0) * 100.0, 0.0), 100.0) AS att_c,
    least(greatest(greatest(1.0 - (practice_total_q / 14.0) / 15.0, 0.0) * 100.0, 0.0), 100.0) AS prac_c,
    least(greatest(coalesce((snapshot_date - latest_note_date)::DOUBLE, 30.0), 0.0), 30.0) AS days_since,
    CASE WHEN series IS NULL OR _n < 3 THEN NULL ELSE list_sum(list_slice(series, 1, _hn)) / _hn END AS _head,
    CASE WHEN series IS NULL OR _n < 3 THEN NULL ELSE list_sum(list_slice(series, _n - 2, _n)) / 3.0 END AS _tail
  FROM day_profile),
day_scores AS (
  SELECT snapshot_date, student_id,
    least(greatest(round_even((att_c * 0.35 + prac_c * 0.30
      + (CASE WHEN _head IS NULL THEN 50.0 WHEN _tail < _head THEN 100.0 ELSE 0.0 END) * 0.20
      + least(greatest(days_since / 30.0 * 100.0, 0.0), 100.0) * 0.15) * 100.0, 0) / 100.0, 0.0), 100.0) AS risk_score
  FROM day_parts),
snapshots AS (
  SELECT snapshot_date, student_id, risk_score,
    CASE WHEN risk_score >= 75 THEN 'CRITICAL' WHEN risk_score >= 50 THEN 'HIGH'
         WHEN risk_score >= 25 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
  FROM day_scores)
