-- uses: homeroom_roster
-- Homeroom marks that count under some work week.
SELECT r.*, m.date, dayname(m.date) AS day, m.status, m.note
FROM homeroom_marks m
JOIN students s ON s.id = m.student_id AND s.year_group_id = m.year_group_id
JOIN homeroom_roster r ON r.student_key = s.id
WHERE m.status IS NOT NULL
