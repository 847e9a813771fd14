-- uses: mismatch_lessons
SELECT * EXCLUDE (report) RENAME (contradicting_classes AS classes_not_absent)
FROM mismatch_lessons WHERE report = 'absent_in_homeroom_but_in_class'
