-- Reference result of publish_outputs (DuckDB over the raw line tables).
WITH
{typed_inputs},
{scores},
{templates}
SELECT * FROM (VALUES
  ('priority_list', (SELECT count(*) FROM scored)), ('campus_sink', (SELECT count(*) FROM scored WHERE campus_id IS NOT NULL)),
  ('outbox_csv_sink', (SELECT count(*) FROM scored WHERE risk_level IN ('CRITICAL', 'HIGH'))),
  ('dashboard_json_sink', (SELECT count(*) FROM scored)), ('tier_distribution', 4),
  ('campus_summary', (SELECT count(DISTINCT campus_id) FROM scored)), ('top_at_risk', (SELECT least(10, count(*)) FROM scored)),
  ('tier_exemplars', (SELECT count(DISTINCT risk_level) FROM scored)), ('quality_summary', 5), ('run_log_sink', 1)) t(output, rows)
