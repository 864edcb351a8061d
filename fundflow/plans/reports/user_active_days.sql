-- Distinct active days per user and month.
WITH l AS (
    SELECT user_id, CASE WHEN regexp_full_match(trim(report_date), '[0-9]{8}') THEN CAST(try_strptime(trim(report_date), '%Y%m%d') AS DATE) END AS d FROM user_balance
)
SELECT user_id, CAST(date_trunc('month', d) AS DATE) AS month,
       CAST(COUNT(DISTINCT d) AS BIGINT) AS active_days
FROM l
WHERE d IS NOT NULL
GROUP BY 1, 2
