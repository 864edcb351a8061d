-- Balance on each user's last day with a non-null balance up to 2014-08-31; the largest on ties.
WITH l AS (
    SELECT user_id, CASE WHEN regexp_full_match(trim(report_date), '[0-9]{8}') THEN CAST(try_strptime(trim(report_date), '%Y%m%d') AS DATE) END AS d, balance FROM user_balance
), v AS (
    SELECT * FROM l WHERE d <= DATE '2014-08-31' AND balance IS NOT NULL
), last AS (
    SELECT user_id, MAX(d) AS last_date FROM v GROUP BY user_id
)
SELECT v.user_id, last.last_date, MAX(v.balance) AS balance
FROM v JOIN last ON v.user_id = last.user_id AND v.d = last.last_date
GROUP BY v.user_id, last.last_date
