-- Distinct users per valid ledger day.
WITH l AS (
    SELECT user_id, CASE WHEN regexp_full_match(trim(report_date), '[0-9]{8}') THEN CAST(try_strptime(trim(report_date), '%Y%m%d') AS DATE) END AS d FROM user_balance
)
SELECT d AS report_date, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS users
FROM l
WHERE d IS NOT NULL
GROUP BY d
