-- September 2014 days with calendar parts and each rate's last non-null value up to 2014-08-31.
WITH cal AS (
    SELECT CAST(generate_series AS DATE) AS report_date
    FROM generate_series(DATE '2014-09-01', DATE '2014-09-30', INTERVAL 1 DAY)
), y AS (
    SELECT arg_max(mfd_daily_yield, d) FILTER (WHERE mfd_daily_yield IS NOT NULL AND d <= DATE '2014-08-31') AS mfd_daily_yield
    FROM (SELECT CASE WHEN regexp_full_match(trim(mfd_date), '[0-9]{8}') THEN CAST(try_strptime(trim(mfd_date), '%Y%m%d') AS DATE) END AS d, mfd_daily_yield FROM mfd_day_share_interest)
), s AS (
    SELECT NULL AS _none,
           arg_max(Interest_O_N, d) FILTER (WHERE Interest_O_N IS NOT NULL AND d <= DATE '2014-08-31') AS Interest_O_N,
           arg_max(Interest_1_W, d) FILTER (WHERE Interest_1_W IS NOT NULL AND d <= DATE '2014-08-31') AS Interest_1_W,
           arg_max(Interest_2_W, d) FILTER (WHERE Interest_2_W IS NOT NULL AND d <= DATE '2014-08-31') AS Interest_2_W,
           arg_max(Interest_1_M, d) FILTER (WHERE Interest_1_M IS NOT NULL AND d <= DATE '2014-08-31') AS Interest_1_M,
           arg_max(Interest_3_M, d) FILTER (WHERE Interest_3_M IS NOT NULL AND d <= DATE '2014-08-31') AS Interest_3_M,
           arg_max(Interest_6_M, d) FILTER (WHERE Interest_6_M IS NOT NULL AND d <= DATE '2014-08-31') AS Interest_6_M,
           arg_max(Interest_9_M, d) FILTER (WHERE Interest_9_M IS NOT NULL AND d <= DATE '2014-08-31') AS Interest_9_M,
           arg_max(Interest_1_Y, d) FILTER (WHERE Interest_1_Y IS NOT NULL AND d <= DATE '2014-08-31') AS Interest_1_Y
    FROM (SELECT CASE WHEN regexp_full_match(trim(mfd_date), '[0-9]{8}') THEN CAST(try_strptime(trim(mfd_date), '%Y%m%d') AS DATE) END AS d, * FROM mfd_bank_shibor)
)
SELECT cal.report_date,
       CAST(year(cal.report_date) AS INTEGER) AS year,
       CAST(month(cal.report_date) AS INTEGER) AS month,
       CAST(dayofweek(cal.report_date) + 1 AS INTEGER) AS dayofweek,
       (SELECT mfd_daily_yield FROM y) AS mfd_daily_yield,
       (SELECT Interest_O_N FROM s) AS Interest_O_N,
       (SELECT Interest_1_W FROM s) AS Interest_1_W,
       (SELECT Interest_2_W FROM s) AS Interest_2_W,
       (SELECT Interest_1_M FROM s) AS Interest_1_M,
       (SELECT Interest_3_M FROM s) AS Interest_3_M,
       (SELECT Interest_6_M FROM s) AS Interest_6_M,
       (SELECT Interest_9_M FROM s) AS Interest_9_M,
       (SELECT Interest_1_Y FROM s) AS Interest_1_Y
FROM cal
