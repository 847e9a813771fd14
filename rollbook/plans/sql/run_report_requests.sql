-- uses: rostered_homeroom_marks, enrolled_class_marks
WITH filled AS (
  SELECT request_id, command, coalesce(scope, 'weekly') AS scope,
         coalesce(as_of, CAST(CAST(submitted_at AS DATE) AS VARCHAR)) AS as_of,
         coalesce(work_week, 'mon-fri') AS work_week,
         coalesce(absent_status, 'Absent') AS absent_status
  FROM report_requests),
judged AS (
  SELECT *,
         CASE WHEN command IS NULL OR command NOT IN ('homeroom', 'class', 'combined') THEN 'bad_command'
              WHEN scope NOT IN ('daily', 'weekly', 'monthly') THEN 'bad_scope'
              WHEN TRY_CAST(as_of AS DATE) IS NULL OR as_of LIKE '0000%'
                OR NOT regexp_full_match(as_of, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'bad_date'
              WHEN work_week NOT IN ('mon-fri', 'sun-thurs') THEN 'bad_work_week'
              ELSE 'done' END AS outcome,
         CASE WHEN outcome = 'done' THEN TRY_CAST(as_of AS DATE) END AS end_date,
         CASE WHEN scope = 'daily' THEN end_date
              WHEN scope = 'monthly' THEN CAST(date_trunc('month', end_date) AS DATE)
              WHEN work_week = 'mon-fri' THEN end_date - CAST(isodow(end_date) - 1 AS INT)
              ELSE end_date - CAST(dayofweek(end_date) AS INT) END AS start_date
  FROM filled),
marks AS (
  SELECT 'homeroom' AS source, date, day, status FROM rostered_homeroom_marks
  UNION ALL
  SELECT 'class', date, day, status FROM enrolled_class_marks),
counts AS (
  SELECT request_id, count(*) AS records, count(*) FILTER (status = absent_status) AS absent_records
  FROM judged JOIN marks ON date BETWEEN start_date AND end_date
  WHERE command IN (source, 'combined')
    AND day NOT IN ('Saturday', CASE work_week WHEN 'mon-fri' THEN 'Sunday' ELSE 'Friday' END)
  GROUP BY request_id)
SELECT request_id, outcome, start_date, end_date,
       CASE WHEN outcome = 'done' THEN coalesce(records, 0) END AS records,
       CASE WHEN outcome = 'done' THEN coalesce(absent_records, 0) END AS absent_records
FROM judged LEFT JOIN counts USING (request_id)
