-- Per user and recorded day: totals and the totals 1 and 7 recorded days earlier.
WITH l AS (
    SELECT user_id, CASE WHEN regexp_full_match(trim(report_date), '[0-9]{8}') THEN CAST(try_strptime(trim(report_date), '%Y%m%d') AS DATE) END AS d, total_purchase_amt, total_redeem_amt FROM user_balance
), t AS (
    SELECT user_id, d AS report_date,
           CAST(COALESCE(SUM(total_purchase_amt), 0) AS BIGINT) AS purchase,
           CAST(COALESCE(SUM(total_redeem_amt), 0) AS BIGINT) AS redeem
    FROM l WHERE d IS NOT NULL GROUP BY 1, 2
)
SELECT user_id, report_date, purchase, redeem,
       LAG(purchase, 1) OVER w AS lag1_purchase,
       LAG(purchase, 7) OVER w AS lag7_purchase,
       LAG(redeem, 1) OVER w AS lag1_redeem,
       LAG(redeem, 7) OVER w AS lag7_redeem
FROM t
WINDOW w AS (PARTITION BY user_id ORDER BY report_date)
