-- uses: all_records, marked_days
SELECT student_id, count(*) AS absent_days, count(*) FILTER (NOT explained) AS unexplained_days,
       max(date) FILTER (NOT explained) AS last_unexplained
FROM marked_days
JOIN (SELECT student_id, date, bool_or(has_note) AS explained
      FROM all_records GROUP BY student_id, date) USING (student_id, date)
WHERE is_absent
GROUP BY student_id
HAVING unexplained_days > 0
