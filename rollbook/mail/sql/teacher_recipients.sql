-- uses: teacher_addresses
SELECT teacher_id, string_agg(email, ',' ORDER BY email) AS recipients
FROM teacher_addresses GROUP BY teacher_id
