-- Per month, consumption by category and the users with any category amount.
WITH l AS (SELECT *, CASE WHEN regexp_full_match(trim(report_date), '[0-9]{8}') THEN CAST(try_strptime(trim(report_date), '%Y%m%d') AS DATE) END AS d FROM user_balance)
SELECT CAST(date_trunc('month', d) AS DATE) AS month,
       CAST(COALESCE(SUM(category1), 0) AS BIGINT) AS category1,
       CAST(COALESCE(SUM(category2), 0) AS BIGINT) AS category2,
       CAST(COALESCE(SUM(category3), 0) AS BIGINT) AS category3,
       CAST(COALESCE(SUM(category4), 0) AS BIGINT) AS category4,
       CAST(COUNT(DISTINCT CASE WHEN COALESCE(category1, category2, category3, category4) IS NOT NULL THEN user_id END) AS BIGINT) AS consuming_users
FROM l
WHERE d IS NOT NULL
GROUP BY 1
