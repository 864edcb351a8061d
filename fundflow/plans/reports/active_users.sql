-- Users with rows on at least 5 distinct days of August 2014.
WITH l AS (
    SELECT user_id, CASE WHEN regexp_full_match(trim(report_date), '[0-9]{8}') THEN CAST(try_strptime(trim(report_date), '%Y%m%d') AS DATE) END AS d FROM user_balance
), u AS (
    SELECT user_id, COUNT(DISTINCT d) AS days
    FROM l
    WHERE d BETWEEN DATE '2014-08-01' AND DATE '2014-08-31'
    GROUP BY user_id
)
SELECT CAST(COUNT(*) FILTER (WHERE days >= 5) AS BIGINT) AS active_users FROM u
