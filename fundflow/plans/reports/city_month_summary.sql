-- Per city and month: users, users active on 5 or more days, and flow.
WITH l AS (
    SELECT user_id, CASE WHEN regexp_full_match(trim(report_date), '[0-9]{8}') THEN CAST(try_strptime(trim(report_date), '%Y%m%d') AS DATE) END AS d, total_purchase_amt, total_redeem_amt
    FROM user_balance
), u AS (
    SELECT p.city, l.user_id, CAST(date_trunc('month', l.d) AS DATE) AS month,
           COUNT(DISTINCT l.d) AS days,
           SUM(l.total_purchase_amt) AS pu, SUM(l.total_redeem_amt) AS re
    FROM l JOIN user_profile p ON l.user_id = p.user_id
    WHERE l.d IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT city, month,
       CAST(COUNT(*) AS BIGINT) AS users,
       CAST(COUNT(*) FILTER (WHERE days >= 5) AS BIGINT) AS active_users,
       CAST(COALESCE(SUM(pu), 0) AS BIGINT) AS purchase,
       CAST(COALESCE(SUM(re), 0) AS BIGINT) AS redeem
FROM u
GROUP BY city, month
