-- uses: homeroom_records
SELECT CASE grouping(program, year_group, homeroom_advisor)
         WHEN 0 THEN 'advisor' WHEN 1 THEN 'year_group' WHEN 3 THEN 'program' ELSE 'network'
       END AS level,
       program, year_group, homeroom_advisor, count(DISTINCT student_id) AS students,
       count(*) AS marks, count(*) FILTER (status = 'Absent') AS absent_marks,
       absent_marks / marks AS absence_rate
FROM homeroom_records
GROUP BY ROLLUP (program, year_group, homeroom_advisor)
HAVING count(*) > 0
