-- Template texts of at-risk students (DuckDB), over the `scored` block.
templated AS (
  SELECT *,
    round_even(attendance_rate * 100.0, 0)::BIGINT::VARCHAR || '%' AS attendance_percent,
    printf('%.1f', avg_practice_questions) AS practice_text,
    days_since_last_note::BIGINT::VARCHAR AS days_text
  FROM scored),
template_enriched AS (
  SELECT * EXCLUDE (attendance_percent, practice_text, days_text),
    CASE WHEN risk_level IN ('CRITICAL', 'HIGH') THEN printf('%s: student %s has a risk score of %s, attendance of %s, %s practice questions per day on average, a %s activity trend and %s days since the last facilitator note. Recommended action: %s.',
      CASE WHEN risk_level = 'CRITICAL' THEN 'URGENT - CRITICAL risk' ELSE 'HIGH risk' END,
      student_id, risk_score::VARCHAR, attendance_percent, practice_text, trend_direction, days_text,
      recommended_action) END AS facilitator_summary,
    CASE WHEN risk_level = 'CRITICAL' THEN 'Hello, this is your child''s learning center. We have noticed that your child has missed many sessions and practice activities recently, and we would like to talk with you as soon as possible about how we can help together. Please reply to this message or call us when you are available. Thank you!'
         WHEN risk_level = 'HIGH' THEN 'Hello from your child''s learning center! Your child''s attendance and practice have slipped a little lately. We would love to work with you to help them get back on track, and a facilitator will reach out this week to check in. Thank you for your support!' END AS whatsapp_message,
    CASE WHEN risk_level IN ('CRITICAL', 'HIGH') THEN 'template' END AS generated_by,
    CASE WHEN risk_level IN ('CRITICAL', 'HIGH') THEN 'llm_disabled' END AS llm_error_reason,
    attendance_percent, practice_text, days_text
  FROM templated)
