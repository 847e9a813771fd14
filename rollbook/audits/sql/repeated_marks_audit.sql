-- uses: all_marks
SELECT source, student_key, target_id, date, period, count(*) AS copies,
       count(DISTINCT (status, note)) AS versions, count(DISTINCT status) > 1 AS status_conflict
FROM all_marks
GROUP BY source, student_key, target_id, date, period
HAVING count(*) > 1
