-- uses: mismatch_lessons
SELECT * EXCLUDE (report) RENAME (contradicting_classes AS classes_absent)
FROM mismatch_lessons WHERE report = 'in_homeroom_but_absent_from_class'
