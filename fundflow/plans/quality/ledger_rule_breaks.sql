-- Per valid day: rows, and rows whose present parts do not add up to their total.
WITH l AS (SELECT *, CASE WHEN regexp_full_match(trim(report_date), '[0-9]{8}') THEN CAST(try_strptime(trim(report_date), '%Y%m%d') AS DATE) END AS d FROM user_balance)
SELECT d AS report_date,
       CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE direct_purchase_amt + purchase_bal_amt + purchase_bank_amt <> total_purchase_amt) AS BIGINT) AS purchase_parts_breaks,
       CAST(COUNT(*) FILTER (WHERE consume_amt + transfer_amt <> total_redeem_amt) AS BIGINT) AS redeem_parts_breaks,
       CAST(COUNT(*) FILTER (WHERE tftobal_amt + tftocard_amt <> transfer_amt) AS BIGINT) AS transfer_parts_breaks
FROM l
WHERE d IS NOT NULL
GROUP BY d
