-- Every valid ledger row with its profile and, for each rate on its own, the last value known on its day.
WITH l AS (
    SELECT *, CASE WHEN regexp_full_match(trim(report_date), '[0-9]{8}') THEN CAST(try_strptime(trim(report_date), '%Y%m%d') AS DATE) END AS d FROM user_balance
), quoted AS (
    SELECT mfd_date, 'mfd_daily_yield' AS name, mfd_daily_yield AS rate FROM mfd_day_share_interest
    UNION ALL
    SELECT mfd_date, name, rate FROM (UNPIVOT mfd_bank_shibor ON COLUMNS('Interest_.*') INTO NAME name VALUE rate)
), known AS (
    SELECT CAST(try_strptime(mfd_date, '%Y%m%d') AS DATE) AS r, name, rate FROM quoted
    WHERE rate IS NOT NULL AND regexp_full_match(mfd_date, '[0-9]{8}')
), rates AS (
    PIVOT (SELECT days.d, name, arg_max(rate, r) AS rate FROM (SELECT DISTINCT d FROM l) days JOIN known ON r <= days.d GROUP BY days.d, name)
    ON name IN ('mfd_daily_yield', 'Interest_O_N', 'Interest_1_W', 'Interest_2_W', 'Interest_1_M', 'Interest_3_M', 'Interest_6_M', 'Interest_9_M', 'Interest_1_Y')
    USING any_value(rate) GROUP BY d
)
SELECT l.user_id, l.d AS report_date, p.sex, p.city, p.constellation,
       CAST(year(l.d) AS INTEGER) AS year, CAST(month(l.d) AS INTEGER) AS month, CAST(dayofweek(l.d) + 1 AS INTEGER) AS dayofweek,
       total_purchase_amt, total_redeem_amt, mfd_daily_yield,
       Interest_O_N, Interest_1_W, Interest_2_W, Interest_1_M, Interest_3_M, Interest_6_M, Interest_9_M, Interest_1_Y
FROM l LEFT JOIN user_profile p ON p.user_id = l.user_id LEFT JOIN rates ON rates.d = l.d
WHERE l.d IS NOT NULL
