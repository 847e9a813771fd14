-- uses: class_records
SELECT program, day, period, count(*) AS marks,
       count(*) FILTER (status = 'Absent') AS absent_marks,
       count(*) FILTER (status = 'Late') AS late_marks,
       count(DISTINCT student_id) FILTER (status = 'Absent') AS absent_students,
       absent_marks / marks AS absence_rate
FROM class_records
GROUP BY program, day, period
