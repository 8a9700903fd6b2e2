SELECT 'patients' AS table_name, id,
       count(*) AS occurrence_count, count(DISTINCT p) AS distinct_versions
FROM patients p WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'encounters', id, count(*), count(DISTINCT e)
FROM encounters e WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
