-- uses: marked_days
SELECT student_id,
       CAST(row_number() OVER (PARTITION BY student_id ORDER BY date) AS INT) AS threshold,
       date AS reached_on
FROM marked_days WHERE is_absent
QUALIFY threshold IN (3, 5, 10)
