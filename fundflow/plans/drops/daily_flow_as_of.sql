-- Per drop date and report day, the report day's totals over lines dropped on or before that date.
WITH t AS (
    SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS text FROM balance_lines
), c AS (
    SELECT file_name, line_no, text, string_split(text, ',') AS f FROM t
    WHERE trim(text) <> ''
      AND text <> 'user_id,report_date,balance,prev_balance,total_purchase_amt,direct_purchase_amt,purchase_bal_amt,purchase_bank_amt,total_redeem_amt,consume_amt,transfer_amt,tftobal_amt,tftocard_amt,share_amt,category1,category2,category3,category4'
), u AS (
    SELECT file_name, line_no, CASE WHEN regexp_full_match(f[2], '[0-9]{8}') THEN CAST(try_strptime(f[2], '%Y%m%d') AS DATE) END AS report_date,
           CASE WHEN f[5] = '' THEN 0 ELSE TRY_CAST(f[5] AS BIGINT) END AS purchase,
           CASE WHEN f[9] = '' THEN 0 ELSE TRY_CAST(f[9] AS BIGINT) END AS redeem,
           CAST(try_strptime(regexp_extract(file_name, '_([0-9]{8})\.csv$', 1), '%Y%m%d') AS DATE) AS drop_date
    FROM c
    WHERE len(f) >= 9
      AND CASE WHEN regexp_full_match(f[2], '[0-9]{8}') THEN CAST(try_strptime(f[2], '%Y%m%d') AS DATE) END IS NOT NULL
      AND (f[5] = '' OR (regexp_full_match(f[5], '[+-]?[0-9]+') AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL))
      AND (f[9] = '' OR (regexp_full_match(f[9], '[+-]?[0-9]+') AND TRY_CAST(f[9] AS BIGINT) IS NOT NULL))
), k AS (
    SELECT DISTINCT report_date, drop_date AS as_of FROM u WHERE drop_date IS NOT NULL
)
SELECT k.as_of, k.report_date,
       CAST(SUM(u.purchase) AS BIGINT) AS purchase,
       CAST(SUM(u.redeem) AS BIGINT) AS redeem
FROM k JOIN u ON u.report_date = k.report_date AND u.drop_date <= k.as_of
GROUP BY k.as_of, k.report_date
