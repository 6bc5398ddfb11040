-- Reference result of message_outbox (DuckDB over the raw line tables).
WITH
{typed_inputs},
{scores},
{templates}
SELECT student_id, student_name, parent_phone, facilitator_email, campus_id, risk_level, whatsapp_message, generated_by FROM template_enriched WHERE risk_level IN ('CRITICAL', 'HIGH')
