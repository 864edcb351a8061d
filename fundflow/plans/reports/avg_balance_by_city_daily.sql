-- Mean non-null balance per day and city, users with a profile only.
WITH l AS (
    SELECT user_id, CASE WHEN regexp_full_match(trim(report_date), '[0-9]{8}') THEN CAST(try_strptime(trim(report_date), '%Y%m%d') AS DATE) END AS d, balance FROM user_balance
)
SELECT l.d AS report_date, p.city,
       CASE WHEN COUNT(l.balance) > 0
            THEN CAST(SUM(l.balance) AS DOUBLE) / COUNT(l.balance) END AS average_balance
FROM l JOIN user_profile p ON l.user_id = p.user_id
WHERE l.d IS NOT NULL
GROUP BY 1, 2
