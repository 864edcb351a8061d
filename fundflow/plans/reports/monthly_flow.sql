-- Total purchases and redemptions per calendar month.
WITH l AS (
    SELECT CASE WHEN regexp_full_match(trim(report_date), '[0-9]{8}') THEN CAST(try_strptime(trim(report_date), '%Y%m%d') AS DATE) END AS d, total_purchase_amt, total_redeem_amt
    FROM user_balance
)
SELECT CAST(date_trunc('month', d) AS DATE) AS month,
       CAST(COALESCE(SUM(total_purchase_amt), 0) AS BIGINT) AS purchase,
       CAST(COALESCE(SUM(total_redeem_amt), 0) AS BIGINT) AS redeem
FROM l
WHERE d IS NOT NULL
GROUP BY 1
