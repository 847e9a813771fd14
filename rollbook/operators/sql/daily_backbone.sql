-- uses: all_records
SELECT student_id, date,
       count(*) FILTER (source = 'class' AND status <> 'Absent') AS classes_not_absent,
       count(*) FILTER (source = 'class' AND status = 'Absent') AS classes_absent,
       count(*) FILTER (source = 'homeroom' AND status <> 'Absent') AS homeroom_not_absent,
       count(*) FILTER (source = 'homeroom' AND status = 'Absent') AS homeroom_absent,
       count(*) FILTER (source = 'class') AS total_classes
FROM all_records
WHERE student_id IS NOT NULL
GROUP BY student_id, date
