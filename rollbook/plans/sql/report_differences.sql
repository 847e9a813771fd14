-- uses: homeroom_records, refreshed_homeroom_records
WITH runs AS (
  SELECT *
  FROM (SELECT false AS is_later, * FROM homeroom_records
        UNION ALL BY NAME
        SELECT true AS is_later, * FROM refreshed_homeroom_records)
  WHERE date BETWEEN DATE '2024-02-12' AND DATE '2024-02-16'),
entries AS (
  SELECT *, 'absent_days' AS report, '-' AS blank, coalesce(nullif(note, ''), '"Absent"') AS text
  FROM runs WHERE status = 'Absent'
  UNION ALL
  SELECT *, 'not_present', 'Present', concat(status, ' "', note, '"')
  FROM runs WHERE status <> 'Present'),
cells AS (
  SELECT is_later, report, blank, student_id AS row_label, CAST(date AS VARCHAR) AS header,
         student_name, grade, grade_num, homeroom_advisor, min(text) AS cell
  FROM entries GROUP BY ALL
  UNION ALL
  SELECT is_later, 'cumulative_absences', '0', student_id, status,
         student_name, grade, grade_num, NULL, CAST(count(*) AS VARCHAR)
  FROM runs
  WHERE student_id IS NOT NULL AND student_name IS NOT NULL
    AND grade IS NOT NULL AND grade_num IS NOT NULL
  GROUP BY ALL
  UNION ALL
  SELECT is_later, 'status_breakdown', '0', coalesce(CAST(date AS VARCHAR) || '/' || status, 'Total'),
         coalesce(grade || '/' || homeroom_advisor, 'Total'),
         NULL, grade, grade_num, homeroom_advisor, CAST(count(*) AS VARCHAR)
  FROM runs
  WHERE student_id IS NOT NULL AND homeroom_advisor IS NOT NULL
    AND grade IS NOT NULL AND grade_num IS NOT NULL
  GROUP BY is_later, CUBE ((date, status), (grade, grade_num, homeroom_advisor))),
details AS (
  UNPIVOT (SELECT is_later, row_label, student_name AS "Student Name", grade AS "Grade",
                  CAST(grade_num AS VARCHAR) AS "Grade #", homeroom_advisor AS "Homeroom Advisor"
           FROM cells WHERE report <> 'status_breakdown' AND row_label IS NOT NULL)
  ON COLUMNS(* EXCLUDE (is_later, row_label)) INTO NAME header VALUE cell),
shown AS (
  SELECT is_later, report, blank, row_label, header,
         CASE blank WHEN '0' THEN CAST(sum(TRY_CAST(cell AS BIGINT)) AS VARCHAR)
                    ELSE string_agg(DISTINCT cell, ' | ' ORDER BY cell) END AS cell
  FROM (SELECT * FROM cells WHERE cell <> blank
        UNION ALL BY NAME
        SELECT 'roster' AS report, * FROM details)
  GROUP BY is_later, report, blank, row_label, header)
SELECT report, row_label, header,
       coalesce(max(cell) FILTER (NOT is_later), blank) AS old_cell,
       coalesce(max(cell) FILTER (is_later), blank) AS new_cell
FROM shown
GROUP BY report, blank, row_label, header
HAVING old_cell <> new_cell
