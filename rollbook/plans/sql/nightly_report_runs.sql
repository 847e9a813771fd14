-- uses: checked_mark_changes
WITH nights AS (SELECT DATE '2024-02-26' + CAST(range AS INT) AS as_of FROM range(5)),
known_students AS (
  SELECT * FROM nights
  JOIN (FROM students UNION ALL BY NAME FROM student_feed)
    ON coalesce(CAST(changed_at AS DATE) <= as_of, true)
  QUALIFY row_number() OVER (PARTITION BY as_of, id
                             ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1),
known_memberships AS (
  SELECT * FROM nights
  JOIN (FROM memberships UNION ALL BY NAME FROM membership_feed)
    ON coalesce(CAST(changed_at AS DATE) <= as_of, true)
  QUALIFY rank() OVER (PARTITION BY as_of, user_id, class_id
                       ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1),
known_marks AS (
  SELECT * FROM nights
  JOIN (SELECT 'homeroom' AS kind, year_group_id AS target_id, * FROM homeroom_marks
        UNION ALL BY NAME
        SELECT 'class' AS kind, class_id AS target_id, * FROM class_marks
        UNION ALL BY NAME
        SELECT * FROM checked_mark_changes WHERE verdict = 'valid')
    ON date BETWEEN DATE '2024-02-26' AND as_of AND coalesce(CAST(changed_at AS DATE) <= as_of, true)
  QUALIFY rank() OVER (PARTITION BY as_of, kind, student_id, target_id, date, period
                       ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1),
counts AS (
  SELECT m.as_of, kind AS job, s.student_id, display_name AS student_name, class_grade AS grade,
         class_grade_number - 1 AS grade_num, count(*) AS marks,
         count(*) FILTER (status = 'Absent') AS absent_marks
  FROM known_marks m JOIN known_students s ON s.as_of = m.as_of AND s.id = m.student_id
  WHERE status IS NOT NULL AND s.student_id IS NOT NULL AND display_name IS NOT NULL
    AND class_grade IS NOT NULL AND class_grade_number IS NOT NULL
    AND CASE kind
        WHEN 'homeroom' THEN target_id = s.year_group_id AND target_id IN (SELECT id FROM year_groups)
                             AND homeroom_advisor_id IN (SELECT id FROM teachers)
        ELSE target_id IN (SELECT id FROM classes WHERE NOT archived)
             AND EXISTS (SELECT 1 FROM known_memberships e
                         WHERE e.as_of = m.as_of AND e.user_id = m.student_id
                           AND e.class_id = m.target_id AND e.deleted_at IS NULL) END
  GROUP BY ALL)
SELECT *, rank() OVER (PARTITION BY as_of, job ORDER BY absent_marks DESC, grade_num DESC) AS sort_rank
FROM counts
