-- uses: all_marks, latest_mark_changes
SELECT kind, m.status AS old_status, c.status AS new_status, count(*) AS marks
FROM all_marks m
JOIN latest_mark_changes c ON c.kind = m.source AND c.student_id = m.student_key
  AND c.target_id = m.target_id AND c.date = m.date AND c.period IS NOT DISTINCT FROM m.period
WHERE m.status IS DISTINCT FROM c.status
GROUP BY kind, m.status, c.status
