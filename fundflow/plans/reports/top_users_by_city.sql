-- Per city, users whose August 2014 money moved ranks in the top 3 distinct values.
WITH l AS (
    SELECT user_id, CASE WHEN regexp_full_match(trim(report_date), '[0-9]{8}') THEN CAST(try_strptime(trim(report_date), '%Y%m%d') AS DATE) END AS d, total_purchase_amt, total_redeem_amt FROM user_balance
), f AS (
    SELECT p.city, l.user_id, SUM(l.total_purchase_amt + l.total_redeem_amt) AS flow_total
    FROM l JOIN user_profile p ON l.user_id = p.user_id
    WHERE l.d BETWEEN DATE '2014-08-01' AND DATE '2014-08-31'
    GROUP BY 1, 2
), r AS (
    SELECT *, DENSE_RANK() OVER (PARTITION BY city ORDER BY flow_total DESC NULLS LAST) AS rk FROM f
)
SELECT city, user_id, CAST(flow_total AS BIGINT) AS flow_total
FROM r WHERE rk <= 3
ORDER BY city NULLS FIRST, rk, user_id
