-- Ledger rows with a valid trimmed yyyyMMdd date, typed, repeats kept.
SELECT user_id, d AS report_date, balance, prev_balance, total_purchase_amt, direct_purchase_amt,
       purchase_bal_amt, purchase_bank_amt, total_redeem_amt, consume_amt, transfer_amt, tftobal_amt,
       tftocard_amt, share_amt, category1, category2, category3, category4
FROM (SELECT *, CASE WHEN regexp_full_match(trim(report_date), '[0-9]{8}') THEN CAST(try_strptime(trim(report_date), '%Y%m%d') AS DATE) END AS d FROM user_balance)
WHERE d IS NOT NULL
