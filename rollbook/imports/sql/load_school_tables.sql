WITH figures AS (
  SELECT 'year_groups' AS table_name, * FROM (UNPIVOT (
    SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM year_groups) ON COLUMNS(*))
  UNION ALL SELECT 'teachers', * FROM (UNPIVOT (
    SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM teachers) ON COLUMNS(*))
  UNION ALL SELECT 'students', * FROM (UNPIVOT (
    SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM students) ON COLUMNS(*))
  UNION ALL SELECT 'classes', * FROM (UNPIVOT (
    SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM classes) ON COLUMNS(*))
  UNION ALL SELECT 'memberships', * FROM (UNPIVOT (
    SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM memberships) ON COLUMNS(*))
  UNION ALL SELECT 'homeroom_marks', * FROM (UNPIVOT (
    SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM homeroom_marks) ON COLUMNS(*))
  UNION ALL SELECT 'class_marks', * FROM (UNPIVOT (
    SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM class_marks) ON COLUMNS(*)))
SELECT table_name, name AS column_name, value[1] AS row_count, value[1] - value[2] AS null_count,
       value[3] AS distinct_count
FROM figures
