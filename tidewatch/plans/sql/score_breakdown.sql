-- Reference result of score_breakdown (DuckDB over the raw line tables).
WITH
{typed_inputs},
{scores},
{templates}
SELECT student_id, CASE WHEN risk_score IS NULL THEN '' ELSE printf('%.1f', risk_score) || '' END AS score_text, CASE WHEN risk_score IS NULL THEN '—' ELSE printf('%.2f', risk_score) || '' END AS total_score_text,
  CASE WHEN attendance_rate IS NULL THEN '' ELSE printf('%.1f', attendance_rate * 100.0) || '%' END AS attendance_text,
  CASE WHEN attendance_component IS NULL THEN '—' ELSE printf('%.1f', attendance_component) || '' END AS attendance_component_text, CASE WHEN practice_component IS NULL THEN '—' ELSE printf('%.1f', practice_component) || '' END AS practice_component_text,
  CASE WHEN trend_component IS NULL THEN '—' ELSE printf('%.1f', trend_component) || '' END AS trend_component_text, CASE WHEN notes_component IS NULL THEN '—' ELSE printf('%.1f', notes_component) || '' END AS notes_component_text,
  coalesce(facilitator_summary, '(No facilitator summary available)') AS facilitator_summary,
  coalesce(whatsapp_message, '(No WhatsApp message available)') AS whatsapp_message, coalesce(generated_by, '') AS generated_by
FROM template_enriched
