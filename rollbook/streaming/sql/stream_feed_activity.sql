-- uses: checked_mark_changes
SELECT time_bucket(INTERVAL 15 MINUTE, changed_at) - to_minutes(minutes_back) AS window_start,
       count(*) AS changes, count(*) FILTER (verdict <> 'valid') AS invalid_changes,
       count(*) FILTER (date < CAST(changed_at AS DATE)) AS backdated_changes
FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_back FROM checked_mark_changes)
GROUP BY window_start
