-- Mean daily totals over the days with rows from 2013-07-01 to 2014-08-31.
WITH l AS (
    SELECT CASE WHEN regexp_full_match(trim(report_date), '[0-9]{8}') THEN CAST(try_strptime(trim(report_date), '%Y%m%d') AS DATE) END AS d, total_purchase_amt, total_redeem_amt
    FROM user_balance
), daily AS (
    SELECT d, COALESCE(SUM(total_purchase_amt), 0) AS p, COALESCE(SUM(total_redeem_amt), 0) AS r
    FROM l
    WHERE d BETWEEN DATE '2013-07-01' AND DATE '2014-08-31'
    GROUP BY d
)
SELECT CAST(COUNT(*) AS BIGINT) AS days,
       CAST(SUM(p) AS DOUBLE) / COUNT(*) AS mean_purchase,
       CAST(SUM(r) AS DOUBLE) / COUNT(*) AS mean_redeem
FROM daily
