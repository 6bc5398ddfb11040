-- Reference result of campus_priority_list (DuckDB over the raw line tables).
WITH
{typed_inputs},
{scores},
{templates}
SELECT row_number() OVER (PARTITION BY campus_id ORDER BY risk_score DESC, _ord)::BIGINT AS rank, student_id, student_name, campus_id,
  facilitator_email, risk_score, risk_level, attendance_rate, avg_practice_questions, trend_direction, days_since_last_note,
  recommended_action, facilitator_summary, whatsapp_message, generated_by
FROM template_enriched WHERE campus_id IS NOT NULL
