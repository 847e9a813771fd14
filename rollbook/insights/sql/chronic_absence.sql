-- uses: marked_days
SELECT student_id, CAST(date_trunc('month', date) AS DATE) AS month_start, count(*) AS marked_days,
       count(*) FILTER (is_absent) AS absent_days, absent_days / count(*) AS absence_rate
FROM marked_days
GROUP BY student_id, month_start
HAVING 10 * absent_days >= count(*)
