-- uses: class_records
WITH periods AS (
  SELECT student_id, date, period, bool_or(status = 'Absent') AS missed
  FROM class_records WHERE student_id IS NOT NULL AND period IS NOT NULL GROUP BY ALL),
days AS (
  SELECT student_id, date, CAST(count(*) AS INT) AS marked_periods,
         CAST(count(*) FILTER (missed) AS INT) AS missed_periods,
         string_agg(CASE WHEN missed THEN 'm' ELSE 'a' END, '' ORDER BY period) AS course
  FROM periods GROUP BY student_id, date)
SELECT student_id, date, marked_periods, missed_periods,
       CASE WHEN course SIMILAR TO 'm+' THEN 'whole_day'
            WHEN course SIMILAR TO 'm+a+' THEN 'came_late'
            WHEN course SIMILAR TO 'a+m+' THEN 'left_early'
            ELSE 'scattered' END AS pattern
FROM days WHERE missed_periods > 0
