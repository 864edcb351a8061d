-- Per city, September 2014 forecast from the weekday means of its July-August 2014 daily totals.
WITH l AS (
    SELECT p.city, CASE WHEN regexp_full_match(trim(report_date), '[0-9]{8}') THEN CAST(try_strptime(trim(report_date), '%Y%m%d') AS DATE) END AS d, b.total_purchase_amt, b.total_redeem_amt
    FROM user_balance b JOIN user_profile p ON p.user_id = b.user_id
    WHERE p.city IS NOT NULL
), cities AS (
    SELECT DISTINCT city FROM l WHERE d BETWEEN DATE '2014-07-01' AND DATE '2014-08-31'
), cal AS (
    SELECT city, CAST(unnest(generate_series(DATE '2014-07-01', DATE '2014-08-31', INTERVAL 1 DAY)) AS DATE) AS report_date
    FROM cities
), tot AS (
    SELECT city, d, SUM(total_purchase_amt) AS p, SUM(total_redeem_amt) AS r FROM l GROUP BY 1, 2
), s AS (
    SELECT cal.city, cal.report_date, COALESCE(tot.p, 0) AS p, COALESCE(tot.r, 0) AS r
    FROM cal LEFT JOIN tot ON tot.city = cal.city AND tot.d = cal.report_date
), m AS (
    SELECT city, dayofweek(report_date) AS dow, CAST(SUM(p) AS DOUBLE) / COUNT(*) AS mp, CAST(SUM(r) AS DOUBLE) / COUNT(*) AS mr
    FROM s GROUP BY 1, 2
), h AS (
    SELECT CAST(generate_series AS DATE) AS report_date
    FROM generate_series(DATE '2014-09-01', DATE '2014-09-30', INTERVAL 1 DAY)
)
SELECT m.city, h.report_date, m.mp AS purchase, m.mr AS redeem
FROM h JOIN m ON m.dow = dayofweek(h.report_date)
