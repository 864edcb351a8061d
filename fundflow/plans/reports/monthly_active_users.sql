-- Per month, users with rows on at least 5 distinct days.
WITH l AS (
    SELECT user_id, CASE WHEN regexp_full_match(trim(report_date), '[0-9]{8}') THEN CAST(try_strptime(trim(report_date), '%Y%m%d') AS DATE) END AS d FROM user_balance
), u AS (
    SELECT user_id, CAST(date_trunc('month', d) AS DATE) AS month, COUNT(DISTINCT d) AS days
    FROM l
    WHERE d IS NOT NULL
    GROUP BY 1, 2
)
SELECT month, CAST(COUNT(*) FILTER (WHERE days >= 5) AS BIGINT) AS active_users
FROM u
GROUP BY month
