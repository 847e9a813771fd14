-- uses: marked_days, absence_spells
WITH lasted AS (
  SELECT school_days, d.date IS NOT NULL AS end_was_seen,
         CAST(unnest(generate_series(1, school_days)) AS INT) AS absent_days
  FROM absence_spells s
  LEFT JOIN marked_days d ON d.student_id = s.student_id
    AND d.date = last_date + CASE isodow(last_date) WHEN 5 THEN 3 ELSE 1 END)
SELECT absent_days, count(*) AS spells, count(*) FILTER (absent_days = school_days) AS returns,
       returns / spells AS return_rate
FROM lasted
WHERE absent_days < school_days OR end_was_seen
GROUP BY absent_days
