-- Reference result of parent_send_list (DuckDB over the raw line tables).
WITH
{typed_inputs},
{scores},
{templates},
bare AS (SELECT *, regexp_replace(parent_phone, '[\s\x{0085}\x{00A0}\p{Z}-]', '', 'g') AS digits FROM template_enriched
  WHERE risk_level IN ('CRITICAL', 'HIGH')),
phones AS (SELECT *, lpad(digits, 10, '0') AS phone FROM bare WHERE regexp_full_match(digits, '0[0-9]{9}|[1-9][0-9]{8}'))
SELECT phone, list(student_id ORDER BY risk_score DESC, _ord) AS student_ids,
  first(whatsapp_message ORDER BY risk_score DESC, _ord) AS whatsapp_message FROM phones GROUP BY phone
