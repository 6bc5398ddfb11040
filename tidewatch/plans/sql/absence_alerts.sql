-- Reference result of absence_alerts (DuckDB): every student looked at on every day.
WITH
{typed_inputs},
seen AS (
  SELECT student_id, metric_date, CAST(timezone('UTC', loaded_at) AS DATE) AS loaded
  FROM typed_metrics WHERE session_attended_min > 0 AND metric_date IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(loaded), DATE '{as_of}', INTERVAL 1 DAY)) AS DATE) AS day FROM seen),
known AS (
  SELECT r.student_id, r.facilitator_email, d.day, max(s.metric_date) AS last_attended
  FROM typed_roster r CROSS JOIN days d
  LEFT JOIN seen s ON s.student_id = r.student_id AND s.metric_date < d.day AND s.loaded < d.day
  GROUP BY ALL),
judged AS (SELECT *, coalesce(last_attended < day - 7, false) AS absent FROM known),
changes AS (
  SELECT *, lag(absent, 1, false) OVER (PARTITION BY student_id ORDER BY day) AS absent_before,
    min(CASE WHEN NOT absent THEN day END) OVER (
      PARTITION BY student_id ORDER BY day ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS returned_on
  FROM judged)
SELECT student_id, day AS alert_date, last_attended, returned_on, facilitator_email
FROM changes WHERE absent AND NOT absent_before
