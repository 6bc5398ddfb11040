-- Reference result of parse_responses (DuckDB over the raw line tables).
WITH
{reply_checks}
SELECT reply_id, batch_id, attempt, item::BIGINT AS item, student_id, facilitator_summary, whatsapp_message,
  coalesce(list_contains(requested_ids, student_id), false) AS in_batch FROM items
