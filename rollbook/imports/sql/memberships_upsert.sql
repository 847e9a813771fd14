WITH winners AS (
  SELECT user_id, class_id, deleted_at FROM membership_feed
  WHERE user_id IS NOT NULL AND class_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, class_id
                             ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT *, 'kept' AS origin FROM memberships ANTI JOIN winners USING (user_id, class_id)
UNION ALL
SELECT *, CASE WHEN EXISTS (SELECT 1 FROM memberships m
                            WHERE m.user_id = w.user_id AND m.class_id = w.class_id)
               THEN 'updated' ELSE 'inserted' END
FROM winners w
