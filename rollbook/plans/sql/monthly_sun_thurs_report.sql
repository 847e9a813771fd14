-- uses: rostered_homeroom_marks
WITH away AS (
  SELECT * FROM rostered_homeroom_marks
  WHERE status = 'Away' AND day NOT IN ('Friday', 'Saturday')
    AND date BETWEEN DATE '2024-02-01' AND DATE '2024-02-24')
SELECT student_id, student_name, grade, grade_num, homeroom_advisor, d.date,
       coalesce(min(coalesce(nullif(note, ''), '"Away"')) FILTER (away.date = d.date), '-') AS cell
FROM away, (SELECT DISTINCT date FROM away) d
GROUP BY student_id, student_name, grade, grade_num, homeroom_advisor, d.date
