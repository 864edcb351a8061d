-- Zero-filled daily totals 2013-07-01..2014-08-31 with yield, overnight rate and mean-filled 1- and 7-day lags.
WITH l AS (
    SELECT CASE WHEN regexp_full_match(trim(report_date), '[0-9]{8}') THEN CAST(try_strptime(trim(report_date), '%Y%m%d') AS DATE) END AS d, total_purchase_amt, total_redeem_amt FROM user_balance
), cal AS (
    SELECT CAST(generate_series AS DATE) AS report_date
    FROM generate_series(DATE '2013-07-01', DATE '2014-08-31', INTERVAL 1 DAY)
), tot AS (
    SELECT d, SUM(total_purchase_amt) AS p, SUM(total_redeem_amt) AS r
    FROM l WHERE d BETWEEN DATE '2013-07-01' AND DATE '2014-08-31' GROUP BY d
), s AS (
    SELECT cal.report_date, CAST(COALESCE(tot.p, 0) AS BIGINT) AS p, CAST(COALESCE(tot.r, 0) AS BIGINT) AS r
    FROM cal LEFT JOIN tot ON tot.d = cal.report_date
), m AS (
    SELECT CAST(SUM(p) AS DOUBLE) / COUNT(*) AS mp, CAST(SUM(r) AS DOUBLE) / COUNT(*) AS mr FROM s
), y AS (
    SELECT CASE WHEN regexp_full_match(trim(mfd_date), '[0-9]{8}') THEN CAST(try_strptime(trim(mfd_date), '%Y%m%d') AS DATE) END AS d, mfd_daily_yield FROM mfd_day_share_interest
), o AS (
    SELECT CASE WHEN regexp_full_match(trim(mfd_date), '[0-9]{8}') THEN CAST(try_strptime(trim(mfd_date), '%Y%m%d') AS DATE) END AS d, Interest_O_N FROM mfd_bank_shibor
)
SELECT s.report_date,
       CAST(s.p AS DOUBLE) AS purchase,
       CAST(s.r AS DOUBLE) AS redeem,
       COALESCE(y.mfd_daily_yield, 0.0) AS mfd_daily_yield,
       COALESCE(o.Interest_O_N, 0.0) AS Interest_O_N,
       COALESCE(CAST(LAG(s.p, 1) OVER w AS DOUBLE), (SELECT mp FROM m)) AS lag1_purchase,
       COALESCE(CAST(LAG(s.p, 7) OVER w AS DOUBLE), (SELECT mp FROM m)) AS lag7_purchase,
       COALESCE(CAST(LAG(s.r, 1) OVER w AS DOUBLE), (SELECT mr FROM m)) AS lag1_redeem,
       COALESCE(CAST(LAG(s.r, 7) OVER w AS DOUBLE), (SELECT mr FROM m)) AS lag7_redeem
FROM s
LEFT JOIN y ON y.d = s.report_date
LEFT JOIN o ON o.d = s.report_date
WINDOW w AS (ORDER BY s.report_date)
