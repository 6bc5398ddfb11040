-- Reference result of template_enrichment (DuckDB over the raw line tables).
WITH
{typed_inputs},
{scores},
{templates}
SELECT student_id, student_name, campus_id, parent_phone, facilitator_email, session_total_min, practice_total_q, attendance_days, daily_session_series, daily_practice_series, daily_dates, latest_note_date, latest_note_text, attendance_rate, avg_practice_questions, days_since_last_note, attendance_component, practice_component, trend_component, notes_component, risk_score, trend_direction, risk_level, recommended_action, facilitator_summary, whatsapp_message, generated_by, llm_error_reason FROM template_enriched
