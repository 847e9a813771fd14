-- uses: checked_mark_changes
SELECT change_id, changed_at, kind, student_id AS student_key, target_id, date, period, status, note
FROM checked_mark_changes WHERE verdict = 'valid'
