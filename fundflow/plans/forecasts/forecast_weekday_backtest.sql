-- August 2014 weekday means of June-July 2014 beside the actual August daily totals.
WITH l AS (
    SELECT user_id, CASE WHEN regexp_full_match(trim(report_date), '[0-9]{8}') THEN CAST(try_strptime(trim(report_date), '%Y%m%d') AS DATE) END AS d, total_purchase_amt, total_redeem_amt FROM user_balance
), cal AS (
    SELECT CAST(generate_series AS DATE) AS report_date
    FROM generate_series(DATE '2014-06-01', DATE '2014-07-31', INTERVAL 1 DAY)
), tot AS (
    SELECT d, SUM(total_purchase_amt) AS p, SUM(total_redeem_amt) AS r FROM l GROUP BY d
), s AS (
    SELECT cal.report_date, COALESCE(tot.p, 0) AS p, COALESCE(tot.r, 0) AS r
    FROM cal LEFT JOIN tot ON tot.d = cal.report_date
), m AS (
    SELECT dayofweek(report_date) AS dow, CAST(SUM(p) AS DOUBLE) / COUNT(*) AS mp, CAST(SUM(r) AS DOUBLE) / COUNT(*) AS mr
    FROM s GROUP BY 1
), h AS (
    SELECT CAST(generate_series AS DATE) AS report_date
    FROM generate_series(DATE '2014-08-01', DATE '2014-08-31', INTERVAL 1 DAY)
)
, a AS (
    SELECT h.report_date, CAST(COALESCE(SUM(l.total_purchase_amt), 0) AS BIGINT) AS pa,
           CAST(COALESCE(SUM(l.total_redeem_amt), 0) AS BIGINT) AS ra
    FROM h LEFT JOIN l ON l.d = h.report_date
    GROUP BY h.report_date
)
SELECT h.report_date, m.mp AS purchase_pred, m.mr AS redeem_pred, a.pa AS purchase_actual, a.ra AS redeem_actual
FROM h JOIN m ON m.dow = dayofweek(h.report_date) JOIN a ON a.report_date = h.report_date
