-- Reference result of tier_transitions (DuckDB over the raw line tables).
WITH
{typed_inputs},
snapshot_days AS (SELECT * FROM (VALUES (DATE '2026-05-18'), (DATE '2026-05-25')) t(snapshot_date)),
{snapshot_scores},
tier_order AS (SELECT * FROM (VALUES ('LOW', 0), ('MEDIUM', 1), ('HIGH', 2), ('CRITICAL', 3)) t(risk_level, o))
SELECT b.student_id, b.risk_level AS tier_before, a.risk_level AS tier_after, b.risk_score AS score_before,
  a.risk_score AS score_after, ta.o > tb.o AS worsened
FROM snapshots b JOIN snapshots a ON a.student_id = b.student_id
JOIN tier_order tb ON tb.risk_level = b.risk_level JOIN tier_order ta ON ta.risk_level = a.risk_level
WHERE b.snapshot_date = DATE '2026-05-18' AND a.snapshot_date = DATE '2026-05-25' AND a.risk_level <> b.risk_level
