-- uses: mismatch_lessons, mismatch_week_context
-- The CSV records of the week of 12 February 2024, with and without match_date. Headers serve both.
WITH lessons AS (
  SELECT * FROM mismatch_lessons WHERE date BETWEEN DATE '2024-02-12' AND DATE '2024-02-16'),
sheets AS (
  SELECT report, count_header, coalesce(max(slot_no), 0) AS width
  FROM (VALUES ('absent_in_homeroom_but_in_class', 'Count of Classes Not Absent'),
               ('in_homeroom_but_absent_from_class', 'Count of Classes Absent')) r(report, count_header)
  LEFT JOIN lessons USING (report)
  GROUP BY report, count_header),
entries AS (
  SELECT DISTINCT true AS match_date, * EXCLUDE (slot_no, class_name, status_note) FROM lessons
  UNION ALL BY NAME
  SELECT false AS match_date, * FROM mismatch_week_context),
slotted AS (
  SELECT report, date, student_id, flatten(list([class_name, status_note] ORDER BY slot_no)) AS slots
  FROM lessons GROUP BY ALL),
days AS (
  SELECT match_date, report, date, student_id,
         [CAST(date AS VARCHAR), '="' || student_id || '"', student_name, year_group,
          homeroom_advisor, grade] AS names,
         grade_num, hr_summary, total_classes, contradicting_classes, slots
  FROM entries JOIN slotted USING (report, date, student_id))
SELECT match_date, report, date, student_id,
       concat_ws(',',
         array_to_string([concat('"', replace(text, '"', '""'), '"') FOR text IN names], ','),
         coalesce(CAST(grade_num AS VARCHAR), '""'),
         '"' || replace(hr_summary, '"', '""') || '"', total_classes, contradicting_classes,
         array_to_string([concat('"', replace(text, '"', '""'), '"') FOR text IN slots], ',')
       ) || repeat(',"",""', width - contradicting_classes) AS csv_record
FROM days JOIN sheets USING (report)
UNION ALL
SELECT NULL, report, NULL, NULL,
       concat('"Date","Student Id","Student Name","Year Group","Homeroom Advisor","Grade",',
              '"Grade #","HR Summary","Total Classes","', count_header, '"',
              array_to_string([format(',"Class{0}","StatusNote{0}"', n + 1) FOR n IN range(width)], ''))
FROM sheets
