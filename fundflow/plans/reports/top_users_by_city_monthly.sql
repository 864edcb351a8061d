-- Per month and city, users whose money moved ranks in the top 3 distinct values.
WITH l AS (
    SELECT user_id, CASE WHEN regexp_full_match(trim(report_date), '[0-9]{8}') THEN CAST(try_strptime(trim(report_date), '%Y%m%d') AS DATE) END AS d, total_purchase_amt, total_redeem_amt FROM user_balance
), f AS (
    SELECT CAST(date_trunc('month', l.d) AS DATE) AS month, p.city, l.user_id,
           SUM(l.total_purchase_amt + l.total_redeem_amt) AS flow_total
    FROM l JOIN user_profile p ON l.user_id = p.user_id
    WHERE l.d IS NOT NULL
    GROUP BY 1, 2, 3
), r AS (
    SELECT *, DENSE_RANK() OVER (PARTITION BY month, city ORDER BY flow_total DESC NULLS LAST) AS rk FROM f
)
SELECT month, city, user_id, CAST(flow_total AS BIGINT) AS flow_total
FROM r WHERE rk <= 3
ORDER BY month, city NULLS FIRST, rk, user_id
