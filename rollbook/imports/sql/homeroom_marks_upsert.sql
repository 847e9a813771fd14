-- uses: latest_mark_changes
WITH winners AS (SELECT * FROM latest_mark_changes WHERE kind = 'homeroom')
SELECT *, 'kept' AS origin
FROM homeroom_marks ANTI JOIN winners USING (student_id, year_group_id, date)
UNION ALL
SELECT student_id, year_group_id, date, status, note,
       CASE WHEN EXISTS (SELECT 1 FROM homeroom_marks m
                         WHERE m.student_id = w.student_id AND m.year_group_id = w.year_group_id
                           AND m.date = w.date)
            THEN 'updated' ELSE 'inserted' END
FROM winners w
