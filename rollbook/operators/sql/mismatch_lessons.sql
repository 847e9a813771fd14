-- uses: all_records, mismatch_days
SELECT report, d.date, d.student_id, h.student_name, h.year_group, h.homeroom_advisor, h.grade,
       h.grade_num, h.status_note AS hr_summary, total_classes, contradicting_classes,
       CAST(row_number() OVER (
         PARTITION BY report, d.student_id, d.date
         ORDER BY c.period NULLS FIRST, c.class_name NULLS FIRST, c.status, c.note NULLS FIRST
       ) AS INT) AS slot_no,
       c.class_name, c.status_note
FROM mismatch_days d
JOIN all_records h ON h.source = 'homeroom' AND h.student_id = d.student_id AND h.date = d.date
  AND (h.status = 'Absent') = absent_in_homeroom
JOIN all_records c ON c.source = 'class' AND c.student_id = d.student_id AND c.date = d.date
  AND (c.status <> 'Absent') = absent_in_homeroom
