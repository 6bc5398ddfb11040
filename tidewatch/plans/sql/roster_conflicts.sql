-- Reference result of roster_conflicts (DuckDB over the raw line tables).
WITH
{typed_inputs}
SELECT student_id, count(*)::BIGINT AS lines,
  count(DISTINCT coalesce(student_name, chr(0) || 'null')) > 1 AS name_changed,
  count(DISTINCT coalesce(campus_id, chr(0) || 'null')) > 1 AS campus_changed,
  count(DISTINCT coalesce(parent_phone, chr(0) || 'null')) > 1 AS phone_changed,
  count(DISTINCT coalesce(facilitator_email, chr(0) || 'null')) > 1 AS email_changed,
  min(row_id) AS first_row_id, max(row_id) AS last_row_id
  FROM roster_lines GROUP BY student_id HAVING count(*) > 1
