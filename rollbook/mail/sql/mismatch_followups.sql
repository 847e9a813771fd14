-- uses: mismatch_days, rostered_homeroom_marks, taught_class_records, teacher_recipients
WITH people AS (
  SELECT report, date, student_id, 'advisor' AS role, advisor_id AS teacher_id,
         contradicting_classes AS lessons
  FROM mismatch_days JOIN rostered_homeroom_marks USING (student_id, date)
  WHERE (status = 'Absent') = absent_in_homeroom
  UNION ALL
  SELECT report, date, student_id, if(teacher_id IS NULL, 'unassigned', 'class_teacher'), teacher_id,
         count(*)
  FROM mismatch_days JOIN taught_class_records USING (student_id, date)
  WHERE (status <> 'Absent') = absent_in_homeroom
  GROUP BY report, date, student_id, teacher_id)
SELECT report, date, student_id, role, teacher_id, recipients, lessons
FROM people LEFT JOIN teacher_recipients USING (teacher_id)
