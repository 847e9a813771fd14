-- uses: all_records
SELECT week_start, student_id, student_name, class_name, grade, grade_num, day, period,
       coalesce(min(note_or_status) FILTER (day = 'Monday'), '-') AS monday,
       coalesce(min(note_or_status) FILTER (day = 'Tuesday'), '-') AS tuesday,
       coalesce(min(note_or_status) FILTER (day = 'Wednesday'), '-') AS wednesday,
       coalesce(min(note_or_status) FILTER (day = 'Thursday'), '-') AS thursday,
       coalesce(min(note_or_status) FILTER (day = 'Friday'), '-') AS friday,
       rank() OVER (PARTITION BY week_start
                    ORDER BY grade_num NULLS LAST, student_name NULLS LAST) AS sort_rank
FROM all_records
WHERE source = 'class' AND status = 'Absent'
GROUP BY week_start, student_id, student_name, class_name, grade, grade_num, day, period
