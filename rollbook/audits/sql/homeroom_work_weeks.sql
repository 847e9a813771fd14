-- uses: homeroom_roster
SELECT * EXCLUDE (absent, away),
       CASE WHEN sunday_marks > friday_marks THEN 'sun-thurs' ELSE 'mon-fri' END AS work_week,
       CASE WHEN away > absent THEN 'Away' WHEN absent > 0 THEN 'Absent' END AS absent_status
FROM (SELECT advisor_id, homeroom_advisor, count(*) AS marks,
             count(*) FILTER (isodow(date) = 5) AS friday_marks,
             count(*) FILTER (isodow(date) = 7) AS sunday_marks,
             count(*) FILTER (status = 'Absent') AS absent,
             count(*) FILTER (status = 'Away') AS away
      FROM homeroom_marks m JOIN homeroom_roster r ON r.student_key = m.student_id
      WHERE status IS NOT NULL
      GROUP BY advisor_id, homeroom_advisor)
