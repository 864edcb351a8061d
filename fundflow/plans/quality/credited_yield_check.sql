-- Per user and month, the yield credited beside the yield that the published rate per 10,000 units gives.
WITH v AS (
    SELECT user_id, CASE WHEN regexp_full_match(trim(report_date), '[0-9]{8}') THEN CAST(try_strptime(trim(report_date), '%Y%m%d') AS DATE) END AS d, share_amt, prev_balance FROM user_balance
), rated AS (
    SELECT v.*, v.prev_balance * y.mfd_daily_yield / 10000 AS due
    FROM v LEFT JOIN mfd_day_share_interest y ON y.mfd_date = strftime(v.d, '%Y%m%d')
    WHERE v.d IS NOT NULL
)
SELECT user_id, CAST(date_trunc('month', d) AS DATE) AS month, COUNT(*) AS ledger_rows,
       COUNT(*) FILTER (WHERE share_amt IS NOT NULL AND due IS NOT NULL) AS checked_rows,
       CAST(COALESCE(SUM(share_amt) FILTER (WHERE due IS NOT NULL), 0) AS BIGINT) AS credited,
       COALESCE(SUM(due) FILTER (WHERE share_amt IS NOT NULL), 0) AS expected
FROM rated GROUP BY ALL
