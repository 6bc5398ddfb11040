-- Reference result of batch_prompts (DuckDB over the raw line tables).
WITH
{typed_inputs},
{scores},
batches AS (
  SELECT *, row_number() OVER (PARTITION BY campus_id
    ORDER BY CASE WHEN risk_level = 'CRITICAL' THEN 0 ELSE 1 END, risk_score DESC, _ord) AS position
  FROM scored WHERE risk_level IN ('CRITICAL', 'HIGH'))
SELECT campus_id, ((position - 1) // 10)::BIGINT AS batch_no, list(student_id ORDER BY position) AS student_ids,
  'You help facilitators of a learning program reach students whose engagement is slipping.
For every student listed below, write:
1. facilitator_summary: two sentences for the facilitator, action-oriented, naming what to do next.
2. whatsapp_message: a warm message to the student''s parent, under 100 words, that never mentions scores, risk levels or numbers.
Answer with one entry per student holding student_id, facilitator_summary and whatsapp_message.
Students (JSON):
' || to_json(list(struct_pack(student_id := student_id, risk_level := risk_level,
    risk_score := risk_score, attendance_rate := attendance_rate, avg_practice_questions := avg_practice_questions,
    trend_direction := trend_direction, days_since_last_note := days_since_last_note,
    recommended_action := recommended_action) ORDER BY position))::VARCHAR AS prompt
FROM batches GROUP BY campus_id, (position - 1) // 10
