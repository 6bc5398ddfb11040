-- Reference result of campus_list (DuckDB over the raw line tables).
WITH
{typed_inputs}
SELECT row_number() OVER (ORDER BY campus_id)::BIGINT AS position, campus_id FROM (SELECT DISTINCT campus_id FROM typed_roster WHERE campus_id IS NOT NULL)
