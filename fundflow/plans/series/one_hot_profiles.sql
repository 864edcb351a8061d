-- Per user, one-hot lists of sex and constellation; values numbered by falling profile count, last value all zeros.
WITH idx AS (
    SELECT feature, value,
           ROW_NUMBER() OVER (PARTITION BY feature ORDER BY c DESC, value ASC) - 1 AS i,
           COUNT(*) OVER (PARTITION BY feature) AS n
    FROM (
        SELECT feature, value, COUNT(*) AS c FROM (
            SELECT 'sex' AS feature, sex AS value FROM user_profile
            UNION ALL
            SELECT 'constellation' AS feature, constellation AS value FROM user_profile
        ) WHERE value IS NOT NULL GROUP BY 1, 2
    )
)
SELECT p.user_id,
       CASE WHEN s.i IS NULL THEN NULL
            ELSE list_transform(range(s.n - 1), lambda k: CASE WHEN k = s.i THEN CAST(1.0 AS DOUBLE) ELSE CAST(0.0 AS DOUBLE) END) END AS sex_vec,
       CASE WHEN c.i IS NULL THEN NULL
            ELSE list_transform(range(c.n - 1), lambda k: CASE WHEN k = c.i THEN CAST(1.0 AS DOUBLE) ELSE CAST(0.0 AS DOUBLE) END) END AS constellation_vec
FROM user_profile p
LEFT JOIN idx s ON s.feature = 'sex' AND s.value = p.sex
LEFT JOIN idx c ON c.feature = 'constellation' AND c.value = p.constellation
