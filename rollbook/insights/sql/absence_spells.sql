-- uses: marked_days
WITH absences AS (SELECT student_id, date FROM marked_days WHERE is_absent),
starts AS (
  SELECT student_id, date AS first_date FROM absences a
  WHERE NOT EXISTS (SELECT 1 FROM absences b WHERE b.student_id = a.student_id
                    AND b.date = a.date - CASE isodow(a.date) WHEN 1 THEN 3 ELSE 1 END))
SELECT a.student_id, first_date, max(date) AS last_date, CAST(count(*) AS INT) AS school_days
FROM absences a ASOF JOIN starts s ON s.student_id = a.student_id AND a.date >= s.first_date
GROUP BY a.student_id, first_date
