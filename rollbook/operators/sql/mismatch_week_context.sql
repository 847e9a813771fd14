-- uses: all_records, mismatch_days
SELECT DISTINCT report, d.date, d.student_id, student_name, year_group, homeroom_advisor, grade,
       grade_num, status_note AS hr_summary, total_classes, contradicting_classes
FROM mismatch_days d
JOIN all_records h ON h.source = 'homeroom' AND h.student_id = d.student_id
  AND h.week_start = date_trunc('week', d.date) AND (h.status = 'Absent') = absent_in_homeroom
