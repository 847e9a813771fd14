-- uses: homeroom_roster
WITH days AS (
  SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
  FROM homeroom_marks)
SELECT student_key, d.date, advisor_id,
       CASE WHEN count(m.date) = 0 THEN 'no_mark'
            WHEN count(m.status) = 0 THEN 'no_status'
            ELSE 'other_year_group' END AS reason
FROM homeroom_roster
JOIN students s ON s.id = student_key
JOIN days d ON isodow(d.date) <= 5
LEFT JOIN homeroom_marks m ON m.student_id = student_key AND m.date = d.date
GROUP BY student_key, d.date, advisor_id
HAVING count(m.status) FILTER (m.year_group_id = s.year_group_id) = 0
