WITH days AS (
  SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
  FROM (SELECT date FROM homeroom_marks UNION ALL SELECT date FROM class_marks))
SELECT 'mon-fri' AS work_week, date, dayname(date) AS day, CAST(date AS VARCHAR) AS date_label,
       dayname(date) NOT IN ('Saturday', 'Sunday') AS is_school_day,
       date - CAST(isodow(date) - 1 AS INT) AS week_start
FROM days
UNION ALL
SELECT 'sun-thurs', date, dayname(date), CAST(date AS VARCHAR),
       dayname(date) NOT IN ('Friday', 'Saturday'), date - CAST(dayofweek(date) AS INT)
FROM days
