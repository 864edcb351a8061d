-- Total purchases and redemptions per valid ledger day.
WITH l AS (
    SELECT CASE WHEN regexp_full_match(trim(report_date), '[0-9]{8}') THEN CAST(try_strptime(trim(report_date), '%Y%m%d') AS DATE) END AS report_date, total_purchase_amt, total_redeem_amt
    FROM user_balance
)
SELECT report_date,
       CAST(COALESCE(SUM(total_purchase_amt), 0) AS BIGINT) AS purchase,
       CAST(COALESCE(SUM(total_redeem_amt), 0) AS BIGINT) AS redeem
FROM l
WHERE report_date IS NOT NULL
GROUP BY report_date
ORDER BY report_date
