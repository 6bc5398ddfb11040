-- Reference result of template_messages (DuckDB over the raw line tables).
WITH
{typed_inputs},
{scores},
{templates}
SELECT student_id, risk_level, attendance_percent, practice_text, days_text, facilitator_summary, whatsapp_message FROM template_enriched WHERE risk_level IN ('CRITICAL', 'HIGH')
