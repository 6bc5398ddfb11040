-- Reference result of search_students (DuckDB over the raw line tables).
WITH
{typed_inputs},
{scores}
SELECT row_number() OVER (ORDER BY coalesce(risk_score, 0) DESC, _ord)::BIGINT AS rank, student_id, student_name, campus_id, facilitator_email, risk_score, risk_level, attendance_rate, avg_practice_questions, trend_direction, days_since_last_note, recommended_action FROM scored WHERE campus_id = 'C001' AND contains(lower(student_name), 'ar')
