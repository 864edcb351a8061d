-- Per user, every day from the first to the last recorded day, zero-filled.
WITH l AS (
    SELECT user_id, CASE WHEN regexp_full_match(trim(report_date), '[0-9]{8}') THEN CAST(try_strptime(trim(report_date), '%Y%m%d') AS DATE) END AS d, total_purchase_amt, total_redeem_amt FROM user_balance
), t AS (
    SELECT user_id, d AS report_date,
           COALESCE(SUM(total_purchase_amt), 0) AS purchase,
           COALESCE(SUM(total_redeem_amt), 0) AS redeem
    FROM l WHERE d IS NOT NULL GROUP BY 1, 2
), b AS (
    SELECT user_id, MIN(report_date) AS lo, MAX(report_date) AS hi FROM t GROUP BY user_id
), s AS (
    SELECT user_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS report_date FROM b
)
SELECT s.user_id, s.report_date,
       CAST(COALESCE(t.purchase, 0) AS BIGINT) AS purchase,
       CAST(COALESCE(t.redeem, 0) AS BIGINT) AS redeem,
       t.user_id IS NOT NULL AS has_row
FROM s LEFT JOIN t ON t.user_id = s.user_id AND t.report_date = s.report_date
