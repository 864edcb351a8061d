-- September 2014 forecast: each day's mean purchase and redeem of its weekday over July-August 2014.
WITH l AS (
    SELECT user_id, CASE WHEN regexp_full_match(trim(report_date), '[0-9]{8}') THEN CAST(try_strptime(trim(report_date), '%Y%m%d') AS DATE) END AS d, total_purchase_amt, total_redeem_amt FROM user_balance
), cal AS (
    SELECT CAST(generate_series AS DATE) AS report_date
    FROM generate_series(DATE '2014-07-01', DATE '2014-08-31', INTERVAL 1 DAY)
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
    FROM generate_series(DATE '2014-09-01', DATE '2014-09-30', INTERVAL 1 DAY)
)
SELECT h.report_date, m.mp AS purchase, m.mr AS redeem
FROM h JOIN m ON m.dow = dayofweek(h.report_date)
