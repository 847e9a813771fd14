-- uses: homeroom_roster, rostered_homeroom_marks
WITH days AS (
  SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
  FROM homeroom_marks)
SELECT advisor_id, homeroom_advisor, date, students
FROM (SELECT advisor_id, homeroom_advisor, count(*) AS students FROM homeroom_roster GROUP BY ALL)
JOIN days ON isodow(date) <= 5
ANTI JOIN rostered_homeroom_marks USING (advisor_id, date)
