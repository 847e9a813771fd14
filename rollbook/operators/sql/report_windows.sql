WITH windows AS (
  SELECT as_of, scope, work_week, weekend,
         CASE WHEN scope = 'daily' THEN as_of
              WHEN scope = 'monthly' THEN CAST(date_trunc('month', as_of) AS DATE)
              WHEN work_week = 'mon-fri' THEN as_of - CAST(isodow(as_of) - 1 AS INT)
              ELSE as_of - CAST(dayofweek(as_of) AS INT) END AS start_date
  FROM (SELECT DISTINCT date AS as_of FROM homeroom_marks),
       (VALUES ('daily'), ('weekly'), ('monthly')) scopes(scope),
       (VALUES ('mon-fri', [6, 7]), ('sun-thurs', [5, 6])) weeks(work_week, weekend))
SELECT as_of, scope, work_week, start_date,
       (SELECT CAST(count(*) AS INT) FROM generate_series(start_date, as_of, INTERVAL 1 DAY) days(d)
        WHERE NOT list_contains(weekend, isodow(d))) AS school_days,
       (SELECT count(status) FROM homeroom_marks
        WHERE date BETWEEN start_date AND as_of
          AND NOT list_contains(weekend, isodow(date))) AS recorded_marks
FROM windows
