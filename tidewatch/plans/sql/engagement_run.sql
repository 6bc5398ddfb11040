-- Reference result of engagement_run (DuckDB over the raw line tables).
WITH
{typed_inputs},
{scores},
{templates}
SELECT row_number() OVER (ORDER BY risk_score DESC, _ord)::BIGINT AS rank, student_id, student_name, campus_id, facilitator_email,
  risk_score, risk_level, attendance_rate, avg_practice_questions, trend_direction, days_since_last_note, recommended_action FROM scored
