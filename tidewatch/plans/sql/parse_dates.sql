-- Reference result of parse_dates (DuckDB over the raw line tables).
WITH
{typed_inputs}
SELECT 'metrics' AS source, row_id, raw_metric_date AS raw_value, parsed,
  metric_date IS NOT NULL AND parsed IS NULL AS bad FROM (SELECT *, CASE WHEN regexp_matches(metric_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN try_strptime(metric_date, '%Y-%m-%d')::DATE END AS parsed FROM tok_metrics)
UNION ALL
SELECT 'notes', row_id, raw_note_date, parsed, note_date IS NOT NULL AND parsed IS NULL FROM (SELECT *, CASE WHEN regexp_matches(note_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN try_strptime(note_date, '%Y-%m-%d')::DATE END AS parsed FROM tok_notes)
