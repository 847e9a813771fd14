-- uses: homeroom_records
WITH weeks AS (
  SELECT grade_num, CAST(date_trunc('week', date) AS DATE) AS week_start, count(*) AS marks,
         count(*) FILTER (status = 'Absent') AS absent_marks, absent_marks / marks AS absence_rate
  FROM homeroom_records WHERE grade_num IS NOT NULL GROUP BY grade_num, week_start)
SELECT w.*, p.absence_rate AS previous_rate, w.absence_rate / nullif(p.absence_rate, 0) AS rate_ratio
FROM weeks w LEFT JOIN weeks p ON p.grade_num = w.grade_num AND p.week_start = w.week_start - 7
