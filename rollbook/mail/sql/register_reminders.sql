-- uses: incomplete_class_registers, live_assignments, teacher_recipients
SELECT CAST(date_trunc('week', date) AS DATE) AS week_start, teacher_id,
       count(DISTINCT class_id) AS class_count, count(*) AS lessons,
       CAST(sum(unmarked) AS BIGINT) AS unmarked, min(date) AS first_date, recipients
FROM incomplete_class_registers
LEFT JOIN live_assignments USING (class_id)
LEFT JOIN teacher_recipients USING (teacher_id)
GROUP BY ALL
