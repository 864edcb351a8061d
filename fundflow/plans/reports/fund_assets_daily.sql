-- Per calendar day, every user's last known balance added up, by looking each user up on each day.
WITH v AS (
    SELECT user_id, CASE WHEN regexp_full_match(trim(report_date), '[0-9]{8}') THEN CAST(try_strptime(trim(report_date), '%Y%m%d') AS DATE) END AS d, balance
    FROM user_balance WHERE balance IS NOT NULL
), b AS (
    SELECT user_id, d, MAX(balance) AS balance FROM v WHERE d IS NOT NULL GROUP BY user_id, d
), held AS (
    SELECT c.d, b.user_id, arg_max(b.balance, b.d) AS balance
    FROM (SELECT CAST(range AS DATE) AS d FROM range(DATE '2013-07-01', DATE '2014-09-01', INTERVAL 1 DAY)) c
    LEFT JOIN b ON b.d <= c.d
    GROUP BY c.d, b.user_id
)
SELECT d AS report_date, COUNT(user_id) AS users, CAST(COALESCE(SUM(balance), 0) AS BIGINT) AS assets
FROM held GROUP BY d
