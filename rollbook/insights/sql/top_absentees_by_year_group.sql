-- uses: homeroom_records
SELECT year_group, student_id, count(DISTINCT date) AS absent_days,
       CAST(rank() OVER (PARTITION BY year_group ORDER BY absent_days DESC) AS INT) AS absence_rank
FROM homeroom_records
WHERE status = 'Absent' AND student_id IS NOT NULL AND year_group IS NOT NULL
GROUP BY year_group, student_id
QUALIFY absence_rank <= 10
