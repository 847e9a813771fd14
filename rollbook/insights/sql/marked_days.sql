-- uses: homeroom_records
SELECT student_id, date, bool_or(status = 'Absent') AS is_absent
FROM homeroom_records WHERE student_id IS NOT NULL GROUP BY student_id, date
