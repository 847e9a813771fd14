-- uses: homeroom_records, class_records
SELECT h.status AS homeroom_status, c.status AS class_status, count(*) AS pairs,
       count(DISTINCT (student_id, date)) AS student_days,
       count(*) / sum(count(*)) OVER (PARTITION BY h.status) AS share
FROM homeroom_records h JOIN class_records c USING (student_id, date)
GROUP BY h.status, c.status
