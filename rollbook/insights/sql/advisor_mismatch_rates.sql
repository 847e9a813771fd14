-- uses: rostered_homeroom_marks, daily_backbone
SELECT advisor_id, homeroom_advisor, count(*) AS compared_days,
       count(*) FILTER (status = 'Absent' AND classes_not_absent > 0) AS absent_but_in_class,
       count(*) FILTER (status <> 'Absent' AND classes_absent > 0) AS in_but_absent,
       (absent_but_in_class + in_but_absent) / compared_days AS mismatch_rate
FROM daily_backbone JOIN rostered_homeroom_marks USING (student_id, date)
WHERE homeroom_absent + homeroom_not_absent = 1 AND total_classes > 0
GROUP BY advisor_id, homeroom_advisor
