-- Mean non-null balance per normalised star sign on 2014-03-01.
WITH l AS (
    SELECT user_id, CASE WHEN regexp_full_match(trim(report_date), '[0-9]{8}') THEN CAST(try_strptime(trim(report_date), '%Y%m%d') AS DATE) END AS d, balance FROM user_balance
), p AS (
    SELECT user_id, CASE WHEN trim(constellation, ' '||chr(9)) = '' THEN NULL ELSE upper(substr(trim(constellation, ' '||chr(9)), 1, 1)) || lower(substr(trim(constellation, ' '||chr(9)), 2)) END AS constellation FROM user_profile
)
SELECT p.constellation,
       CASE WHEN COUNT(l.balance) > 0
            THEN CAST(SUM(l.balance) AS DOUBLE) / COUNT(l.balance) END AS average_balance
FROM l JOIN p ON l.user_id = p.user_id
WHERE l.d = DATE '2014-03-01'
GROUP BY p.constellation
ORDER BY average_balance DESC NULLS LAST
