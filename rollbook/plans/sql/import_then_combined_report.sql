-- uses: refreshed_homeroom_records, refreshed_class_records
WITH mornings AS (
  SELECT student_id, date, status = 'Absent' AS absent,
         min(CASE WHEN regexp_matches(note, '[^\t-\r\x1c-\x1f\x{85}\pZ]')
                  THEN status || ': "' || note || '"' ELSE status END) AS hr_summary
  FROM refreshed_homeroom_records
  WHERE date BETWEEN DATE '2024-02-26' AND DATE '2024-03-01'
  GROUP BY student_id, date, absent HAVING count(*) = 1)
SELECT CASE WHEN absent THEN 'absent_in_homeroom_but_in_class'
            ELSE 'in_homeroom_but_absent_from_class' END AS report,
       date, student_id, hr_summary, count(*) AS total_classes,
       count(*) FILTER ((status = 'Absent') <> absent) AS contradicting_classes
FROM mornings JOIN refreshed_class_records USING (student_id, date)
GROUP BY absent, date, student_id, hr_summary
HAVING contradicting_classes > 0
