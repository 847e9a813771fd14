-- uses: homeroom_records, class_records
-- The records of both kinds, with the texts that reports make of them.
SELECT *,
       CAST(date_trunc('week', date) AS DATE) AS week_start,
       coalesce(regexp_matches(note, '[^\t-\r\x1c-\x1f\x{85}\pZ]'), false) AS has_note,
       CASE WHEN has_note THEN status || ': "' || note || '"' ELSE status END AS status_note,
       status || ' "' || coalesce(note, '') || '"' AS summary,
       coalesce(nullif(note, ''), '"' || status || '"') AS note_or_status
FROM (SELECT 'homeroom' AS source, * FROM homeroom_records
      UNION ALL BY NAME
      SELECT 'class' AS source, * FROM class_records)
