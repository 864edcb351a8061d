-- Per user and month: purchases, redemptions and money moved over rows with both amounts.
WITH l AS (
    SELECT user_id, CASE WHEN regexp_full_match(trim(report_date), '[0-9]{8}') THEN CAST(try_strptime(trim(report_date), '%Y%m%d') AS DATE) END AS d, total_purchase_amt, total_redeem_amt
    FROM user_balance
)
SELECT user_id,
       CAST(date_trunc('month', d) AS DATE) AS month,
       CAST(COALESCE(SUM(total_purchase_amt), 0) AS BIGINT) AS purchase,
       CAST(COALESCE(SUM(total_redeem_amt), 0) AS BIGINT) AS redeem,
       CAST(COALESCE(SUM(total_purchase_amt + total_redeem_amt), 0) AS BIGINT) AS flow_total
FROM l
WHERE d IS NOT NULL
GROUP BY 1, 2
