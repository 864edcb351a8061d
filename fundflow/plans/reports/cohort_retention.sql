-- Users by month of their first row, and how many of them have rows on 5 days of each later month.
WITH v AS (
    SELECT user_id, CASE WHEN regexp_full_match(trim(report_date), '[0-9]{8}') THEN CAST(try_strptime(trim(report_date), '%Y%m%d') AS DATE) END AS d FROM user_balance
), first AS (
    SELECT user_id, date_trunc('month', MIN(d)) AS cohort FROM v WHERE d IS NOT NULL GROUP BY user_id
), months AS (
    SELECT user_id, date_trunc('month', d) AS month, COUNT(DISTINCT d) AS days FROM v WHERE d IS NOT NULL GROUP BY ALL
), sizes AS (
    SELECT cohort, COUNT(*) AS n FROM first GROUP BY cohort
)
SELECT CAST(cohort AS DATE) AS cohort, CAST(month AS DATE) AS month, ANY_VALUE(n) AS cohort_users,
       COUNT(*) FILTER (WHERE days >= 5) AS active_users
FROM months JOIN first USING (user_id) JOIN sizes USING (cohort)
GROUP BY cohort, month
