-- uses: rostered_homeroom_marks
SELECT student_id, student_name, year_group, homeroom_advisor, grade, grade_num, program,
       date, day, status, note
FROM rostered_homeroom_marks
WHERE isodow(date) <= 5
