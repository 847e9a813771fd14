-- uses: refreshed_homeroom_records
SELECT *, rank() OVER (ORDER BY absent DESC, grade_num DESC) AS sort_rank
FROM (SELECT student_id, student_name, grade, grade_num,
             count(*) FILTER (status = 'Absent') AS absent,
             count(*) FILTER (status = 'Excused') AS excused,
             count(*) FILTER (status = 'Late') AS late,
             count(*) FILTER (status = 'Present') AS present,
             count(*) - absent - excused - late - present AS other_marks
      FROM refreshed_homeroom_records
      WHERE date BETWEEN DATE '2024-02-26' AND DATE '2024-03-01' AND student_id IS NOT NULL
        AND student_name IS NOT NULL AND grade IS NOT NULL AND grade_num IS NOT NULL
      GROUP BY student_id, student_name, grade, grade_num)
