-- Lifetime flow, active days and date range per user.
WITH l AS (
    SELECT user_id, CASE WHEN regexp_full_match(trim(report_date), '[0-9]{8}') THEN CAST(try_strptime(trim(report_date), '%Y%m%d') AS DATE) END AS d, total_purchase_amt, total_redeem_amt
    FROM user_balance
)
SELECT user_id,
       CAST(COALESCE(SUM(total_purchase_amt), 0) AS BIGINT) AS purchase,
       CAST(COALESCE(SUM(total_redeem_amt), 0) AS BIGINT) AS redeem,
       CAST(COUNT(DISTINCT d) AS BIGINT) AS active_days,
       MIN(d) AS first_date,
       MAX(d) AS last_date
FROM l
WHERE d IS NOT NULL
GROUP BY user_id
