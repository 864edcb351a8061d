-- Per user and day, rows whose previous balance is neither one of the day before nor one that another row of the day left.
WITH v AS (
    SELECT user_id, CASE WHEN regexp_full_match(trim(report_date), '[0-9]{8}') THEN CAST(try_strptime(trim(report_date), '%Y%m%d') AS DATE) END AS d, balance, prev_balance FROM user_balance
), compared AS (
    SELECT user_id, d, prev_balance FROM v
    WHERE prev_balance IS NOT NULL
      AND EXISTS (SELECT 1 FROM v y WHERE y.user_id = v.user_id AND y.d = v.d - 1 AND y.balance IS NOT NULL)
), judged AS (
    SELECT *, NOT EXISTS (SELECT 1 FROM v y WHERE y.user_id = c.user_id AND y.d = c.d - 1 AND y.balance = c.prev_balance)
          AND NOT EXISTS (SELECT 1 FROM v s WHERE s.user_id = c.user_id AND s.d = c.d AND s.balance = c.prev_balance
                          AND s.prev_balance IS DISTINCT FROM s.balance) AS broken
    FROM compared c
)
SELECT user_id, d AS report_date, COUNT(*) AS compared_rows, COUNT(*) FILTER (WHERE broken) AS break_rows
FROM judged GROUP BY user_id, d HAVING COUNT(*) FILTER (WHERE broken) > 0
