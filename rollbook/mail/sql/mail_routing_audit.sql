-- uses: homeroom_roster, live_assignments, teacher_addresses
WITH enrolled AS (
  SELECT DISTINCT user_id, class_id FROM memberships
  WHERE deleted_at IS NULL AND user_id IN (SELECT id FROM students)
    AND class_id IN (SELECT id FROM classes WHERE NOT archived)),
duties AS (
  SELECT teacher_id, count(*) AS places
  FROM (SELECT teacher_id FROM enrolled JOIN live_assignments USING (class_id)
        UNION ALL SELECT advisor_id FROM homeroom_roster)
  GROUP BY teacher_id)
SELECT 'no_teacher' AS problem, NULL AS teacher_id, class_id, NULL AS email, count(*) AS places
FROM enrolled ANTI JOIN live_assignments USING (class_id) GROUP BY class_id
UNION ALL
SELECT 'no_address', teacher_id, NULL, NULL, places
FROM duties ANTI JOIN teacher_addresses USING (teacher_id)
UNION ALL
SELECT 'shared_address', teacher_id, NULL, email, places
FROM duties JOIN teacher_addresses own USING (teacher_id)
WHERE EXISTS (SELECT 1 FROM teacher_addresses other JOIN teachers ON id = other.teacher_id
              WHERE other.email = own.email AND other.teacher_id <> own.teacher_id)
