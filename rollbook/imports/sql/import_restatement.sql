-- uses: homeroom_records, refreshed_homeroom_records
SELECT CAST(date_trunc('week', date) AS DATE) AS week_start, student_id,
       count(*) FILTER (side = 'before') AS marks_before,
       count(*) FILTER (side = 'after') AS marks_after,
       count(*) FILTER (side = 'before' AND status = 'Absent') AS absent_before,
       count(*) FILTER (side = 'after' AND status = 'Absent') AS absent_after
FROM (SELECT 'before' AS side, student_id, date, status FROM homeroom_records
      UNION ALL
      SELECT 'after', student_id, date, status FROM refreshed_homeroom_records)
WHERE student_id IS NOT NULL
GROUP BY week_start, student_id
HAVING marks_before <> marks_after OR absent_before <> absent_after
