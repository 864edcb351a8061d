-- Mean non-null balance per city on 2014-03-01, users with a profile only, highest first.
WITH l AS (
    SELECT user_id, CASE WHEN regexp_full_match(trim(report_date), '[0-9]{8}') THEN CAST(try_strptime(trim(report_date), '%Y%m%d') AS DATE) END AS d, balance FROM user_balance
)
SELECT p.city,
       CASE WHEN COUNT(l.balance) > 0
            THEN CAST(SUM(l.balance) AS DOUBLE) / COUNT(l.balance) END AS average_balance
FROM l JOIN user_profile p ON l.user_id = p.user_id
WHERE l.d = DATE '2014-03-01'
GROUP BY p.city
ORDER BY average_balance DESC NULLS LAST
