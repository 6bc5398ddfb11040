-- Reference result of unmatched_activity (DuckDB over the raw line tables).
WITH
{typed_inputs}
SELECT source, student_id, lines,
  EXISTS (SELECT 1 FROM typed_roster r WHERE r.student_id = upper(regexp_replace(u.student_id, '^\s+|\s+$', '', 'g'))) AS near_match
  FROM (SELECT 'metrics' AS source, student_id, count(*)::BIGINT AS lines FROM typed_metrics WHERE NOT id_repaired GROUP BY student_id
        UNION ALL SELECT 'notes', student_id, count(*)::BIGINT FROM typed_notes WHERE NOT id_repaired GROUP BY student_id) u
  WHERE student_id NOT IN (SELECT student_id FROM typed_roster)
