-- uses: latest_mark_changes
SELECT kind, student_id AS student_key, target_id, date, period, change_id, status, note
FROM latest_mark_changes
