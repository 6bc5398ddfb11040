-- Shared cleaning steps of the reference queries (DuckDB): null tokens, placeholder IDs,
-- lenient typing and roster dedupe over roster_rows, metric_rows and note_rows.
tok_roster AS (
  SELECT row_id, student_id AS raw_student_id, campus_id AS raw_campus_id,
    CASE WHEN student_id IN ('', 'N/A', 'n/a', 'NULL', 'null', '-', 'NA', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE student_id END AS student_id, CASE WHEN student_name IN ('', 'N/A', 'n/a', 'NULL', 'null', '-', 'NA', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE student_name END AS student_name, CASE WHEN campus_id IN ('', 'N/A', 'n/a', 'NULL', 'null', '-', 'NA', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE campus_id END AS campus_id,
    CASE WHEN parent_phone IN ('', 'N/A', 'n/a', 'NULL', 'null', '-', 'NA', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE parent_phone END AS parent_phone, CASE WHEN facilitator_email IN ('', 'N/A', 'n/a', 'NULL', 'null', '-', 'NA', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE facilitator_email END AS facilitator_email
  FROM roster_rows),
tok_metrics AS (
  SELECT row_id, source_file, loaded_at,
    student_id AS raw_student_id, metric_date AS raw_metric_date,
    session_attended_min AS raw_session_attended_min, practice_questions AS raw_practice_questions,
    CASE WHEN student_id IN ('', 'N/A', 'n/a', 'NULL', 'null', '-', 'NA', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE student_id END AS student_id, CASE WHEN metric_date IN ('', 'N/A', 'n/a', 'NULL', 'null', '-', 'NA', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE metric_date END AS metric_date, CASE WHEN session_attended_min IN ('', 'N/A', 'n/a', 'NULL', 'null', '-', 'NA', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE session_attended_min END AS session_attended_min, CASE WHEN practice_questions IN ('', 'N/A', 'n/a', 'NULL', 'null', '-', 'NA', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE practice_questions END AS practice_questions
  FROM metric_rows),
tok_notes AS (
  SELECT row_id, source_file, loaded_at, student_id AS raw_student_id, note_date AS raw_note_date,
    CASE WHEN student_id IN ('', 'N/A', 'n/a', 'NULL', 'null', '-', 'NA', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE student_id END AS student_id, CASE WHEN note_date IN ('', 'N/A', 'n/a', 'NULL', 'null', '-', 'NA', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE note_date END AS note_date, CASE WHEN note_text IN ('', 'N/A', 'n/a', 'NULL', 'null', '-', 'NA', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE note_text END AS note_text
  FROM note_rows),
id_cells AS (
  SELECT 'roster' AS source, 'student_id' AS col, 0 AS k, row_id, raw_student_id AS raw_value FROM tok_roster WHERE (student_id IS NULL OR regexp_matches(student_id, '^\s*$'))
  UNION ALL SELECT 'roster', 'campus_id', 1, row_id, raw_campus_id FROM tok_roster WHERE (campus_id IS NULL OR regexp_matches(campus_id, '^\s*$'))
  UNION ALL SELECT 'metrics', 'student_id', 2, row_id, raw_student_id FROM tok_metrics WHERE (student_id IS NULL OR regexp_matches(student_id, '^\s*$'))
  UNION ALL SELECT 'notes', 'student_id', 3, row_id, raw_student_id FROM tok_notes WHERE (student_id IS NULL OR regexp_matches(student_id, '^\s*$'))),
placeholders AS (
  SELECT source, col, row_id, raw_value, printf('UNKNOWN_%03d', row_number() OVER (ORDER BY k, row_id)) AS assigned
  FROM id_cells),
roster_lines AS (
  SELECT r.row_id, coalesce(ps.assigned, r.student_id) AS student_id, r.student_name,
    coalesce(pc.assigned, r.campus_id) AS campus_id, r.parent_phone, r.facilitator_email
  FROM tok_roster r
  LEFT JOIN placeholders ps ON ps.source = 'roster' AND ps.col = 'student_id' AND ps.row_id = r.row_id
  LEFT JOIN placeholders pc ON pc.source = 'roster' AND pc.col = 'campus_id' AND pc.row_id = r.row_id),
deduped AS (
  SELECT student_id, student_name, campus_id, parent_phone, facilitator_email, row_id, copies FROM (
    SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY row_id DESC) AS rn,
      count(*) OVER (PARTITION BY student_id) AS copies
    FROM roster_lines) WHERE rn = 1),
typed_roster AS (
  SELECT student_id, student_name, campus_id, parent_phone, facilitator_email, row_id AS _ord FROM deduped),
typed_metrics AS (
  SELECT m.row_id AS _ord, coalesce(p.assigned, m.student_id) AS student_id,
    CASE WHEN regexp_matches(m.metric_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN try_strptime(m.metric_date, '%Y-%m-%d')::DATE END AS metric_date,
    coalesce(CASE WHEN regexp_matches(m.session_attended_min, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(m.session_attended_min AS DOUBLE) END, 0.0) AS session_attended_min,
    coalesce(CASE WHEN regexp_matches(m.practice_questions, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(m.practice_questions AS DOUBLE) END, 0.0) AS practice_questions,
    m.source_file, m.loaded_at, p.assigned IS NOT NULL AS id_repaired,
    m.metric_date AS tok_metric_date, m.raw_metric_date,
    m.raw_session_attended_min, m.raw_practice_questions,
    CASE WHEN m.session_attended_min IS NULL THEN 'missing_numeric' WHEN (CASE WHEN regexp_matches(m.session_attended_min, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(m.session_attended_min AS DOUBLE) END) IS NULL THEN 'type_mismatch' ELSE 'ok' END AS status_session_attended_min,
    CASE WHEN m.practice_questions IS NULL THEN 'missing_numeric' WHEN (CASE WHEN regexp_matches(m.practice_questions, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(m.practice_questions AS DOUBLE) END) IS NULL THEN 'type_mismatch' ELSE 'ok' END AS status_practice_questions
  FROM tok_metrics m
  LEFT JOIN placeholders p ON p.source = 'metrics' AND p.row_id = m.row_id),
typed_notes AS (
  SELECT n.row_id AS _ord, coalesce(p.assigned, n.student_id) AS student_id,
    CASE WHEN regexp_matches(n.note_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN try_strptime(n.note_date, '%Y-%m-%d')::DATE END AS note_date, n.note_text,
    n.source_file, n.loaded_at, p.assigned IS NOT NULL AS id_repaired,
    n.note_date AS tok_note_date, n.raw_note_date
  FROM tok_notes n
  LEFT JOIN placeholders p ON p.source = 'notes' AND p.row_id = n.row_id),
quality_events AS (
  SELECT 'missing_id' AS type, p.source, p.col AS "column", p.row_id,
    CASE WHEN p.source = 'roster' AND p.col = 'campus_id' THEN l.student_id ELSE p.assigned END AS student_id,
    p.raw_value, p.assigned
  FROM placeholders p LEFT JOIN roster_lines l ON p.source = 'roster' AND l.row_id = p.row_id
  UNION ALL
  SELECT 'bad_date', 'metrics', 'metric_date', _ord, student_id, raw_metric_date, NULL
  FROM typed_metrics WHERE tok_metric_date IS NOT NULL AND metric_date IS NULL
  UNION ALL
  SELECT 'bad_date', 'notes', 'note_date', _ord, student_id, raw_note_date, NULL
  FROM typed_notes WHERE tok_note_date IS NOT NULL AND note_date IS NULL
  UNION ALL
  SELECT status_session_attended_min, 'metrics', 'session_attended_min', _ord, student_id, raw_session_attended_min, NULL
  FROM typed_metrics WHERE status_session_attended_min <> 'ok'
  UNION ALL
  SELECT status_practice_questions, 'metrics', 'practice_questions', _ord, student_id, raw_practice_questions, NULL
  FROM typed_metrics WHERE status_practice_questions <> 'ok'
  UNION ALL
  SELECT 'duplicate_id', 'roster', 'student_id', row_id, student_id, student_id, NULL FROM deduped WHERE copies > 1),
activity AS (
  SELECT student_id, sum(session_attended_min) AS session_total_min, sum(practice_questions) AS practice_total_q,
    count(*) FILTER (WHERE session_attended_min > 0) AS attendance_days,
    list(session_attended_min ORDER BY _ord) AS daily_session_series,
    list(practice_questions ORDER BY _ord) AS daily_practice_series,
    list(metric_date ORDER BY _ord) AS daily_dates
  FROM typed_metrics GROUP BY student_id),
latest AS (
  SELECT student_id, note_date AS latest_note_date, note_text AS latest_note_text FROM (
    SELECT *, row_number() OVER (PARTITION BY student_id
      ORDER BY note_date IS NOT NULL DESC, note_date DESC, _ord DESC) AS rn FROM typed_notes) WHERE rn = 1),
profile AS (
  SELECT r.student_id, r.student_name, r.campus_id, r.parent_phone, r.facilitator_email,
    coalesce(a.session_total_min, 0.0) AS session_total_min, coalesce(a.practice_total_q, 0.0) AS practice_total_q,
    coalesce(a.attendance_days, 0)::BIGINT AS attendance_days,
    a.daily_session_series, a.daily_practice_series, a.daily_dates,
    n.latest_note_date, n.latest_note_text, r._ord
  FROM typed_roster r LEFT JOIN activity a USING (student_id) LEFT JOIN latest n USING (student_id))
