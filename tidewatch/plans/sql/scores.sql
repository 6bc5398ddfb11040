-- Score steps of the reference queries (DuckDB), over the `profile` block, at as_of {as_of}.
trended AS (
  SELECT *, len(daily_session_series) AS _n,
    least(len(daily_session_series), 11) AS _hn
  FROM profile),
parts AS (
  SELECT *,
    attendance_days::DOUBLE / 14.0 AS attendance_rate,
    practice_total_q / 14.0 AS avg_practice_questions,
    least(greatest(coalesce((DATE '{as_of}' - latest_note_date)::DOUBLE, 30.0), 0.0), 30.0) AS days_since_last_note,
    least(greatest((1.0 - attendance_days::DOUBLE / 14.0) * 100.0, 0.0), 100.0) AS attendance_component,
    least(greatest(greatest(1.0 - (practice_total_q / 14.0) / 15.0, 0.0) * 100.0, 0.0), 100.0) AS practice_component,
    CASE WHEN daily_session_series IS NULL OR _n < 3 THEN NULL
      ELSE list_sum(list_slice(daily_session_series, 1, _hn)) / _hn END AS _head,
    CASE WHEN daily_session_series IS NULL OR _n < 3 THEN NULL
      ELSE list_sum(list_slice(daily_session_series, _n - 2, _n)) / 3.0 END AS _tail
  FROM trended),
parts2 AS (
  SELECT *,
    CASE WHEN _head IS NULL THEN 50.0 WHEN _tail < _head THEN 100.0 ELSE 0.0 END AS trend_component,
    CASE WHEN _head IS NULL THEN 'stable' WHEN _tail < _head THEN 'declining'
         WHEN _tail > _head THEN 'improving' ELSE 'stable' END AS trend_direction,
    least(greatest(days_since_last_note / 30.0 * 100.0, 0.0), 100.0) AS notes_component
  FROM parts),
parts3 AS (
  SELECT *, least(greatest(round_even((attendance_component * 0.35 + practice_component * 0.30
      + trend_component * 0.20 + notes_component * 0.15) * 100.0, 0) / 100.0, 0.0), 100.0) AS risk_score
  FROM parts2),
scored AS (
  SELECT student_id, student_name, campus_id, parent_phone, facilitator_email, session_total_min,
    practice_total_q, attendance_days, daily_session_series, daily_practice_series, daily_dates,
    latest_note_date, latest_note_text, attendance_rate, avg_practice_questions, days_since_last_note,
    attendance_component, practice_component, trend_component, notes_component, risk_score, trend_direction,
    CASE WHEN risk_score >= 75 THEN 'CRITICAL' WHEN risk_score >= 50 THEN 'HIGH'
         WHEN risk_score >= 25 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
    CASE WHEN risk_score >= 75 THEN 'Contact parent immediately' WHEN risk_score >= 50 THEN 'Schedule check-in this week'
         WHEN risk_score >= 25 THEN 'Monitor closely' ELSE 'On track' END AS recommended_action,
    _ord
  FROM parts3)
