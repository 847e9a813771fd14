-- uses: checked_mark_changes
SELECT change_id, deliveries, verdict, date, period FROM checked_mark_changes
