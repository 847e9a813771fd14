-- uses: absence_spells
SELECT student_id, count(*) AS spells, CAST(sum(school_days) AS BIGINT) AS absent_days,
       max(school_days) AS longest_spell, spells * spells * absent_days AS score
FROM absence_spells
GROUP BY student_id
