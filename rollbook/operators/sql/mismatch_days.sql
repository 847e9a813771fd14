-- uses: daily_backbone
SELECT 'absent_in_homeroom_but_in_class' AS report, true AS absent_in_homeroom, date, student_id,
       total_classes, classes_not_absent AS contradicting_classes
FROM daily_backbone WHERE homeroom_absent = 1 AND classes_not_absent > 0
UNION ALL
SELECT 'in_homeroom_but_absent_from_class', false, date, student_id, total_classes, classes_absent
FROM daily_backbone WHERE homeroom_not_absent = 1 AND classes_absent > 0
