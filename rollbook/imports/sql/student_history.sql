WITH entries AS (
  SELECT * FROM students
  UNION ALL BY NAME
  (SELECT * FROM student_feed WHERE id IS NOT NULL
   QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY change_id DESC) = 1)),
versions AS (
  SELECT *, (student_id, display_name, class_grade, class_grade_number,
             year_group_id, homeroom_advisor_id) AS entry
  FROM entries
  QUALIFY entry IS DISTINCT FROM lag(entry) OVER (PARTITION BY id ORDER BY changed_at NULLS FIRST))
SELECT id, CAST(row_number() OVER in_time AS INT) AS version_no, student_id, display_name,
       class_grade, class_grade_number, year_group_id, homeroom_advisor_id,
       changed_at AS valid_from, lead(changed_at) OVER in_time AS valid_to
FROM versions
WINDOW in_time AS (PARTITION BY id ORDER BY changed_at NULLS FIRST)
