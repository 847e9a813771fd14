-- uses: in_school_marks
SELECT class_id, name AS class_name, program_code AS program, count(*) AS in_school_marks,
       count(*) FILTER (status = 'Absent') AS skips, skips / count(*) AS skip_rate,
       rank() OVER (PARTITION BY program_code ORDER BY skip_rate DESC) AS skip_rank
FROM in_school_marks JOIN classes ON id = class_id AND NOT archived
WHERE status IS NOT NULL
GROUP BY class_id, name, program_code
