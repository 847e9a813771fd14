WITH judged AS (
  SELECT *, CASE kind WHEN 'homeroom' THEN year_group_id ELSE class_id END AS target_id,
         CASE WHEN kind IS NULL OR kind NOT IN ('homeroom', 'class') THEN 'bad_kind'
              WHEN student_id IS NULL THEN 'no_student'
              WHEN target_id IS NULL THEN 'no_target'
              WHEN TRY_CAST(date_text AS DATE) IS NULL OR date_text LIKE '0000%'
                OR NOT regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'bad_date'
              WHEN kind = 'class' AND NOT regexp_full_match(period_text, '[0-9]{1,9}') THEN 'bad_period'
              ELSE 'valid' END AS verdict
  FROM (SELECT *, count(*) AS deliveries FROM mark_feed GROUP BY ALL))
SELECT *, CASE WHEN verdict = 'valid' THEN TRY_CAST(date_text AS DATE) END AS date,
       CASE WHEN verdict = 'valid' AND kind = 'class' THEN TRY_CAST(period_text AS INT) END AS period
FROM judged
