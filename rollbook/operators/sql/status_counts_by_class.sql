-- uses: class_records
SELECT *, rank() OVER (ORDER BY absent DESC, grade_num DESC) AS sort_rank
FROM (SELECT class_name, program, grade, grade_num,
             count(*) FILTER (status = 'Absent') AS absent,
             count(*) FILTER (status = 'Excused') AS excused,
             count(*) FILTER (status = 'Late') AS late,
             count(*) FILTER (status = 'Present') AS present,
             count(*) FILTER (status = 'Suspended') AS suspended,
             count(*) - absent - excused - late - present - suspended AS other_marks
      FROM class_records
      WHERE class_name IS NOT NULL AND program IS NOT NULL
        AND grade IS NOT NULL AND grade_num IS NOT NULL
      GROUP BY class_name, program, grade, grade_num)
