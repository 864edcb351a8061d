-- Non-null sex and constellation values of the star-join frame numbered by falling count, ties ascending.
WITH l AS (
    SELECT user_id, CASE WHEN regexp_full_match(trim(report_date), '[0-9]{8}') THEN CAST(try_strptime(trim(report_date), '%Y%m%d') AS DATE) END AS d, total_purchase_amt, total_redeem_amt FROM user_balance
), y AS (
    SELECT CASE WHEN regexp_full_match(trim(mfd_date), '[0-9]{8}') THEN CAST(try_strptime(trim(mfd_date), '%Y%m%d') AS DATE) END AS d, mfd_daily_yield FROM mfd_day_share_interest
), s AS (
    SELECT CASE WHEN regexp_full_match(trim(mfd_date), '[0-9]{8}') THEN CAST(try_strptime(trim(mfd_date), '%Y%m%d') AS DATE) END AS d, * EXCLUDE (mfd_date) FROM mfd_bank_shibor
), frame AS (
    SELECT l.user_id, l.d AS report_date, p.sex, p.city, p.constellation,
           CAST(year(l.d) AS INTEGER) AS year, CAST(month(l.d) AS INTEGER) AS month,
           CAST(dayofweek(l.d) + 1 AS INTEGER) AS dayofweek,
           l.total_purchase_amt, l.total_redeem_amt, y.mfd_daily_yield,
           s.Interest_O_N, s.Interest_1_W, s.Interest_2_W, s.Interest_1_M, s.Interest_3_M,
           s.Interest_6_M, s.Interest_9_M, s.Interest_1_Y
    FROM l
    JOIN user_profile p ON p.user_id = l.user_id
    JOIN y ON y.d = l.d
    JOIN s ON s.d = l.d
    WHERE l.d IS NOT NULL
), pairs AS (
    SELECT 'sex' AS feature, sex AS value FROM frame
    UNION ALL
    SELECT 'constellation' AS feature, constellation AS value FROM frame
), c AS (
    SELECT feature, value, CAST(COUNT(*) AS BIGINT) AS rows FROM pairs WHERE value IS NOT NULL GROUP BY 1, 2
)
SELECT feature, value, rows,
       CAST(ROW_NUMBER() OVER (PARTITION BY feature ORDER BY rows DESC, value ASC) - 1 AS INTEGER) AS idx
FROM c
