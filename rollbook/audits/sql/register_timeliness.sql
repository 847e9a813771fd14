-- uses: latest_mark_changes
SELECT kind, target_id, count(*) AS marks, count(*) FILTER (days > 0) AS late_marks,
       avg(days) FILTER (days > 0) AS mean_days_late,
       CAST(max(days) FILTER (days > 0) AS INT) AS most_days_late
FROM (SELECT *, CAST(changed_at AS DATE) - date AS days FROM latest_mark_changes)
GROUP BY kind, target_id
