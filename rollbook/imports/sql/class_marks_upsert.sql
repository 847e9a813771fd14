-- uses: latest_mark_changes
WITH winners AS (SELECT * FROM latest_mark_changes WHERE kind = 'class')
SELECT *, 'kept' AS origin
FROM class_marks m
ANTI JOIN winners w ON m.student_id = w.student_id AND m.class_id = w.class_id
  AND m.date = w.date AND m.period IS NOT DISTINCT FROM w.period
UNION ALL
SELECT student_id, class_id, date, period, status, note,
       CASE WHEN EXISTS (SELECT 1 FROM class_marks m
                         WHERE m.student_id = w.student_id AND m.class_id = w.class_id
                           AND m.date = w.date AND m.period IS NOT DISTINCT FROM w.period)
            THEN 'updated' ELSE 'inserted' END
FROM winners w
