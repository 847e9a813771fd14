-- uses: all_marks
SELECT *, first_value(status) OVER (PARTITION BY folded
                                    ORDER BY homeroom_uses + class_uses DESC, status) AS usual_spelling
FROM (SELECT status, count(*) FILTER (source = 'homeroom') AS homeroom_uses,
             count(*) FILTER (source = 'class') AS class_uses,
             translate(trim(status, ' '),
                       'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
      FROM all_marks WHERE status IS NOT NULL GROUP BY status)
