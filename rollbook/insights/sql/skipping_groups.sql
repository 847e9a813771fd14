-- uses: skipping_pairs
WITH RECURSIVE links AS (
  SELECT student_a AS here, student_b AS there FROM skipping_pairs
  UNION ALL
  SELECT student_b, student_a FROM skipping_pairs),
reach(student_key, other) AS (
  SELECT here, here FROM links
  UNION
  SELECT there, other FROM reach JOIN links ON here = student_key WHERE other < there)
SELECT *, count(*) OVER (PARTITION BY group_key) AS group_size
FROM (SELECT student_key, min(other) AS group_key FROM reach GROUP BY student_key)
