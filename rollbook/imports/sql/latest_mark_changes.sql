-- uses: checked_mark_changes
SELECT * FROM checked_mark_changes
WHERE verdict = 'valid'
QUALIFY row_number() OVER (PARTITION BY kind, student_id, target_id, date, period
                           ORDER BY changed_at DESC, change_id DESC) = 1
