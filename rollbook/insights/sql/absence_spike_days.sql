-- uses: homeroom_records
WITH days AS (
  SELECT year_group, date, count(*) AS marks,
         count(*) FILTER (status IN ('Absent', 'Sick')) AS out_marks
  FROM homeroom_records GROUP BY year_group, date)
SELECT d.*, CAST(sum(b.marks) AS BIGINT) AS base_marks,
       CAST(sum(b.out_marks) AS BIGINT) AS base_out_marks
FROM days d JOIN days b ON b.year_group = d.year_group AND b.date BETWEEN d.date - 14 AND d.date - 1
GROUP BY d.year_group, d.date, d.marks, d.out_marks
HAVING d.out_marks >= 3 AND d.out_marks * sum(b.marks) >= 2 * sum(b.out_marks) * d.marks
