-- Reference result of campus_path_key (DuckDB over the raw line tables).
WITH
{typed_inputs}
SELECT campus_id, regexp_replace(campus_id, '[^\p{L}\p{N}_\-]', '_', 'g') AS path_key FROM (SELECT DISTINCT campus_id FROM typed_roster WHERE campus_id IS NOT NULL)
