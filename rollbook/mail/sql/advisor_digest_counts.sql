-- uses: rostered_homeroom_marks
-- What the advisors' messages for the week of 12 February 2024 must show.
SELECT advisor_id, homeroom_advisor, student_id, student_name, grade, grade_num, status,
       count(*) AS marks
FROM rostered_homeroom_marks
WHERE date BETWEEN DATE '2024-02-12' AND DATE '2024-02-16' AND student_id IS NOT NULL
  AND student_name IS NOT NULL AND grade IS NOT NULL AND grade_num IS NOT NULL
GROUP BY ALL
