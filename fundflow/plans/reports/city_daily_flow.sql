-- Purchases and redemptions per city and day, users with a profile only.
WITH l AS (
    SELECT user_id, CASE WHEN regexp_full_match(trim(report_date), '[0-9]{8}') THEN CAST(try_strptime(trim(report_date), '%Y%m%d') AS DATE) END AS d, total_purchase_amt, total_redeem_amt
    FROM user_balance
)
SELECT p.city,
       l.d AS report_date,
       CAST(COALESCE(SUM(l.total_purchase_amt), 0) AS BIGINT) AS purchase,
       CAST(COALESCE(SUM(l.total_redeem_amt), 0) AS BIGINT) AS redeem
FROM l JOIN user_profile p ON l.user_id = p.user_id
WHERE l.d IS NOT NULL
GROUP BY 1, 2
