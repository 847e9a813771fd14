-- uses: all_records
-- The cells of the counts and the two grids, for both reports of the week of 12 February 2024.
WITH week AS (SELECT * FROM all_records WHERE week_start = DATE '2024-02-12'),
complete AS (
  SELECT source, student_id, student_name, grade, grade_num, status FROM week
  WHERE student_id IS NOT NULL AND student_name IS NOT NULL
    AND grade IS NOT NULL AND grade_num IS NOT NULL),
statuses AS (
  SELECT source, status AS header FROM complete
  UNION
  SELECT source, unnest(['Absent', 'Excused', 'Suspended']) FROM complete),
entries AS (
  SELECT 'absent_days' AS report, note_or_status AS text, '-' AS filler, *
  FROM week WHERE status = 'Absent'
  UNION ALL
  SELECT CASE source WHEN 'class' THEN 'non_presents' ELSE 'not_present' END, summary, 'Present', *
  FROM week WHERE status <> 'Present'),
dates AS (SELECT DISTINCT source, report, date AS header FROM entries)
SELECT source, 'cumulative_absences' AS report, student_id AS row_label, header,
       CAST(count(*) FILTER (status = header) AS VARCHAR) AS cell
FROM complete JOIN statuses USING (source)
GROUP BY source, student_id, student_name, grade, grade_num, header
UNION ALL
SELECT source, report,
       CASE source WHEN 'class' THEN concat(student_id, '/', class_name, '/', day, '/', period)
                   ELSE student_id END,
       CAST(header AS VARCHAR), coalesce(min(text) FILTER (date = header), filler)
FROM (SELECT * REPLACE (CASE source WHEN 'class' THEN day END AS day) FROM entries)
JOIN dates USING (source, report)
GROUP BY source, report, filler, student_id, student_name, grade, grade_num, homeroom_advisor,
         class_name, day, period, header
