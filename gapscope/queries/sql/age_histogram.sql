SELECT edges, has_care_gap,
       CAST(if(hi = lo, 1, least(20, 1 + 20 * (age - lo) // (hi - lo))) AS INTEGER) AS bin,
       lo + (bin - 1) * (hi - lo) / 20 AS bin_low,
       lo + bin * (hi - lo) / 20 AS bin_high,
       count(*) AS patients
FROM (
    SELECT 'shared' AS edges, has_care_gap, age, min(age) OVER () AS lo, max(age) OVER () AS hi
    FROM gap_registry_all_classes
    UNION ALL
    SELECT 'own', has_care_gap, age, min(age) OVER status, max(age) OVER status
    FROM gap_registry_all_classes
    WINDOW status AS (PARTITION BY has_care_gap)
)
WHERE age IS NOT NULL
GROUP BY edges, has_care_gap, bin, lo, hi
