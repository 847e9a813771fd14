SELECT class_id, date, period FROM class_marks
WHERE period IS NOT NULL
GROUP BY class_id, date, period
HAVING count(DISTINCT student_id) <= 60
