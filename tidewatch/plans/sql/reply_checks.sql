-- Recorded reply checks (DuckDB): copies dropped, student list found, every item well-formed.
replies AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY reply_id ORDER BY received_at) AS _c FROM model_replies) WHERE _c = 1),
checked0 AS (
  SELECT *,
    status = 'ok' AND coalesce(stop_reason = 'tool_use', false)
      AND coalesce(CASE WHEN json_valid(body) THEN json_type(body, '$.students') = 'ARRAY' END, false) AS found
  FROM replies),
checked AS (
  SELECT *,
    CASE WHEN found THEN json_extract(body, '$.students[*]') END AS arr,
    found AND coalesce(list_bool_and(list_transform(CASE WHEN found THEN json_extract(body, '$.students[*]') END, lambda x:
      json_type(x) = 'OBJECT'
      AND coalesce(json_type(x, '$.student_id') = 'VARCHAR', false)
      AND coalesce(json_type(x, '$.facilitator_summary') = 'VARCHAR', false)
      AND coalesce(json_type(x, '$.whatsapp_message') = 'VARCHAR', false))), true) AS valid,
    CASE WHEN status = 'timeout' THEN 'timeout' WHEN status = 'rate_limit' THEN 'rate_limit'
         WHEN status = 'api_error' THEN 'max_retries_exceeded' END AS status_cause
  FROM checked0),
attempts AS (
  SELECT *, coalesce(status_cause, CASE WHEN NOT valid THEN 'malformed_response' END) AS cause FROM checked),
items AS (
  SELECT reply_id, batch_id, attempt, requested_ids, item,
    json_extract_string(it, '$.student_id') AS student_id,
    json_extract_string(it, '$.facilitator_summary') AS facilitator_summary,
    json_extract_string(it, '$.whatsapp_message') AS whatsapp_message
  FROM (SELECT reply_id, batch_id, attempt, requested_ids, unnest(arr) AS it, unnest(range(1, len(arr) + 1)) AS item
        FROM attempts WHERE valid AND len(arr) > 0)),
failures AS (
  SELECT batch_id, arg_max(campus_id, attempt) AS campus_id, arg_max(batch_no, attempt) AS batch_no,
    count(DISTINCT attempt)::BIGINT AS attempts, arg_max(valid, attempt) AS succeeded,
    CASE WHEN NOT arg_max(valid, attempt) THEN coalesce(arg_min(cause, attempt), arg_max(cause, attempt)) END AS reason
  FROM attempts GROUP BY batch_id),
last_attempt AS (
  SELECT batch_id, arg_max(reply_id, attempt) AS reply_id, arg_max(requested_ids, attempt) AS requested_ids
  FROM attempts GROUP BY batch_id),
requested AS (
  SELECT DISTINCT batch_id, reply_id, student_id FROM (
    SELECT batch_id, reply_id, unnest(requested_ids) AS student_id FROM last_attempt)),
picked AS (
  SELECT reply_id, student_id, arg_max(facilitator_summary, item) AS facilitator_summary,
    arg_max(whatsapp_message, item) AS whatsapp_message
  FROM items WHERE list_contains(requested_ids, student_id) GROUP BY reply_id, student_id),
routed AS (
  SELECT r.batch_id, r.student_id,
    CASE WHEN coalesce(f.succeeded, false) AND p.reply_id IS NOT NULL THEN 'llm' ELSE 'template' END AS generated_by,
    CASE WHEN coalesce(f.succeeded, false) AND p.reply_id IS NOT NULL THEN NULL
         WHEN f.succeeded THEN 'malformed_response' ELSE f.reason END AS llm_error_reason,
    CASE WHEN coalesce(f.succeeded, false) THEN p.facilitator_summary END AS facilitator_summary,
    CASE WHEN coalesce(f.succeeded, false) THEN p.whatsapp_message END AS whatsapp_message
  FROM requested r
  LEFT JOIN picked p ON p.reply_id = r.reply_id AND p.student_id IS NOT DISTINCT FROM r.student_id
  LEFT JOIN failures f ON f.batch_id = r.batch_id)
