-- uses: marked_days
SELECT d.student_id, d.date, d.is_absent, count(*) AS marked_to_date,
       count(*) FILTER (e.is_absent) AS absent_to_date,
       count(*) FILTER (e.is_absent AND e.date > d.date - 14) AS absent_last_14
FROM marked_days d JOIN marked_days e ON e.student_id = d.student_id AND e.date <= d.date
GROUP BY d.student_id, d.date, d.is_absent
