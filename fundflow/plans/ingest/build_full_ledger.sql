-- The distinct valid rows of the ledger table and of the drop lines; UNION removes the repeats.
WITH t AS (
    SELECT regexp_replace(line, '\r$', '') AS text FROM balance_lines
), c AS (
    SELECT string_split(text, ',') AS f FROM t WHERE trim(text) <> '' AND text NOT LIKE 'user_id,report_date,%category4'
), typed AS (
    SELECT CASE WHEN regexp_full_match(f[2], '[0-9]{8}') THEN CAST(try_strptime(f[2], '%Y%m%d') AS DATE) END AS d,
           list_transform(f[1:18], lambda x: CASE WHEN regexp_full_match(x, '[+-]?[0-9]+') THEN TRY_CAST(x AS BIGINT) END) AS n, f
    FROM c WHERE len(f) >= 18
), good AS (
    SELECT d, n FROM typed
    WHERE d IS NOT NULL AND len(list_filter(list_zip(f[1:18], n), lambda z: z[1] <> '' AND z[2] IS NULL)) = 0
)
SELECT n[1] AS user_id, d AS report_date, n[3] AS balance, n[4] AS prev_balance, n[5] AS total_purchase_amt,
       n[6] AS direct_purchase_amt, n[7] AS purchase_bal_amt, n[8] AS purchase_bank_amt, n[9] AS total_redeem_amt,
       n[10] AS consume_amt, n[11] AS transfer_amt, n[12] AS tftobal_amt, n[13] AS tftocard_amt, n[14] AS share_amt,
       n[15] AS category1, n[16] AS category2, n[17] AS category3, n[18] AS category4
FROM good
UNION
SELECT user_id, d, balance, prev_balance, total_purchase_amt, direct_purchase_amt, purchase_bal_amt, purchase_bank_amt,
       total_redeem_amt, consume_amt, transfer_amt, tftobal_amt, tftocard_amt, share_amt, category1, category2, category3, category4
FROM (SELECT *, CASE WHEN regexp_full_match(trim(report_date), '[0-9]{8}') THEN CAST(try_strptime(trim(report_date), '%Y%m%d') AS DATE) END AS d FROM user_balance)
WHERE d IS NOT NULL
