-- uses: in_school_marks, ordinary_lessons
WITH skips AS (
  SELECT DISTINCT student_id, class_id, date, period
  FROM in_school_marks JOIN ordinary_lessons USING (class_id, date, period)
  WHERE status = 'Absent')
SELECT a.student_id AS student_a, b.student_id AS student_b, count(*) AS shared_lessons,
       count(DISTINCT date) AS shared_days, max(date) AS last_date
FROM skips a JOIN skips b USING (class_id, date, period)
WHERE a.student_id < b.student_id
GROUP BY student_a, student_b
HAVING shared_days >= 2
