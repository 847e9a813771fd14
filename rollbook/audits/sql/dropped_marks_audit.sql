WITH judged AS (
  SELECT 'homeroom' AS source, date, status,
         CASE WHEN isodow(date) > 5 THEN 'weekend'
              WHEN status IS NULL THEN 'no_status'
              WHEN s.id IS NULL THEN 'unknown_student'
              WHEN y.id IS NULL THEN 'no_year_group'
              WHEN t.id IS NULL THEN 'no_advisor'
              WHEN m.year_group_id <> s.year_group_id THEN 'other_year_group'
              ELSE 'kept' END AS reason
  FROM homeroom_marks m
  LEFT JOIN students s ON s.id = m.student_id
  LEFT JOIN year_groups y ON y.id = s.year_group_id
  LEFT JOIN teachers t ON t.id = s.homeroom_advisor_id
  UNION ALL
  SELECT 'class', date, status,
         CASE WHEN isodow(date) > 5 THEN 'weekend'
              WHEN status IS NULL THEN 'no_status'
              WHEN s.id IS NULL THEN 'unknown_student'
              WHEN c.id IS NULL THEN 'unknown_class'
              WHEN c.archived IS NOT FALSE THEN 'inactive_class'
              WHEN e.user_id IS NULL THEN 'not_enrolled'
              ELSE 'kept' END
  FROM class_marks m
  LEFT JOIN students s ON s.id = m.student_id
  LEFT JOIN classes c ON c.id = m.class_id
  LEFT JOIN (SELECT DISTINCT user_id, class_id FROM memberships WHERE deleted_at IS NULL) e
    ON e.user_id = m.student_id AND e.class_id = m.class_id)
SELECT source, date, reason, count(*) AS marks, count(*) FILTER (status = 'Absent') AS absent_marks
FROM judged
GROUP BY source, date, reason
