-- uses: all_records
SELECT week_start, student_id, student_name, class_name, grade, grade_num, day, period,
       coalesce(min(summary) FILTER (day = 'Monday'), 'Present') AS monday,
       coalesce(min(summary) FILTER (day = 'Tuesday'), 'Present') AS tuesday,
       coalesce(min(summary) FILTER (day = 'Wednesday'), 'Present') AS wednesday,
       coalesce(min(summary) FILTER (day = 'Thursday'), 'Present') AS thursday,
       coalesce(min(summary) FILTER (day = 'Friday'), 'Present') AS friday,
       rank() OVER (PARTITION BY week_start
                    ORDER BY grade_num NULLS LAST, student_name NULLS LAST) AS sort_rank
FROM all_records
WHERE source = 'class' AND status <> 'Present'
GROUP BY week_start, student_id, student_name, class_name, grade, grade_num, day, period
