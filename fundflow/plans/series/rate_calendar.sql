-- Both rate tables on every calendar day 2013-07-01..2014-08-31, gaps null.
WITH cal AS (
    SELECT CAST(generate_series AS DATE) AS report_date
    FROM generate_series(DATE '2013-07-01', DATE '2014-08-31', INTERVAL 1 DAY)
), y AS (
    SELECT CASE WHEN regexp_full_match(trim(mfd_date), '[0-9]{8}') THEN CAST(try_strptime(trim(mfd_date), '%Y%m%d') AS DATE) END AS d, mfd_daily_yield, mfd_7daily_yield FROM mfd_day_share_interest
), s AS (
    SELECT CASE WHEN regexp_full_match(trim(mfd_date), '[0-9]{8}') THEN CAST(try_strptime(trim(mfd_date), '%Y%m%d') AS DATE) END AS d, Interest_O_N, Interest_1_W, Interest_2_W, Interest_1_M, Interest_3_M,
           Interest_6_M, Interest_9_M, Interest_1_Y
    FROM mfd_bank_shibor
)
SELECT cal.report_date, y.mfd_daily_yield, y.mfd_7daily_yield, s.Interest_O_N, s.Interest_1_W, s.Interest_2_W,
       s.Interest_1_M, s.Interest_3_M, s.Interest_6_M, s.Interest_9_M, s.Interest_1_Y
FROM cal
LEFT JOIN y ON y.d = cal.report_date
LEFT JOIN s ON s.d = cal.report_date
