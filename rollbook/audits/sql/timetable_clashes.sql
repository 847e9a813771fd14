SELECT student_id AS student_key, date, period, count(DISTINCT class_id) AS classes,
       CASE WHEN bool_or(status IN ('Present', 'Late'))
            THEN count(DISTINCT class_id) FILTER (status IN ('Present', 'Late', 'Absent'))
               - count(DISTINCT class_id) FILTER (status IN ('Present', 'Late'))
            ELSE 0 END AS excusable_absences
FROM class_marks
WHERE status IS NOT NULL
GROUP BY student_id, date, period
HAVING count(DISTINCT class_id) > 1 OR period IS NULL
