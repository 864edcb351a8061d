-- Each distinct raw ledger row once.
SELECT DISTINCT user_id, report_date, balance, prev_balance, total_purchase_amt, direct_purchase_amt,
       purchase_bal_amt, purchase_bank_amt, total_redeem_amt, consume_amt, transfer_amt, tftobal_amt,
       tftocard_amt, share_amt, category1, category2, category3, category4
FROM user_balance
