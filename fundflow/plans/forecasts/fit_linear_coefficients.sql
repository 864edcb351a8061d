-- Intercept and coefficients of the purchase and redeem least-squares models.
WITH RECURSIVE l AS (
    SELECT CASE WHEN regexp_full_match(trim(report_date), '[0-9]{8}') THEN CAST(try_strptime(trim(report_date), '%Y%m%d') AS DATE) END AS d, total_purchase_amt, total_redeem_amt FROM user_balance
), cal AS (
    SELECT CAST(generate_series AS DATE) AS report_date
    FROM generate_series(DATE '2013-07-01', DATE '2014-08-31', INTERVAL 1 DAY)
), tot AS (
    SELECT d, SUM(total_purchase_amt) AS p, SUM(total_redeem_amt) AS r
    FROM l WHERE d BETWEEN DATE '2013-07-01' AND DATE '2014-08-31' GROUP BY d
), s AS (
    SELECT cal.report_date, CAST(COALESCE(tot.p, 0) AS BIGINT) AS p, CAST(COALESCE(tot.r, 0) AS BIGINT) AS r
    FROM cal LEFT JOIN tot ON tot.d = cal.report_date
), y AS (
    SELECT CASE WHEN regexp_full_match(trim(mfd_date), '[0-9]{8}') THEN CAST(try_strptime(trim(mfd_date), '%Y%m%d') AS DATE) END AS d, mfd_daily_yield FROM mfd_day_share_interest
), o AS (
    SELECT CASE WHEN regexp_full_match(trim(mfd_date), '[0-9]{8}') THEN CAST(try_strptime(trim(mfd_date), '%Y%m%d') AS DATE) END AS d, Interest_O_N FROM mfd_bank_shibor
), f AS (
    SELECT s.report_date, CAST(s.p AS DOUBLE) AS p, CAST(s.r AS DOUBLE) AS r,
           COALESCE(y.mfd_daily_yield, 0.0) AS yld, COALESCE(o.Interest_O_N, 0.0) AS onr,
           COALESCE(CAST(LAG(s.p, 1) OVER w AS DOUBLE), CAST(SUM(s.p) OVER a AS DOUBLE) / COUNT(*) OVER a) AS l1p,
           COALESCE(CAST(LAG(s.p, 7) OVER w AS DOUBLE), CAST(SUM(s.p) OVER a AS DOUBLE) / COUNT(*) OVER a) AS l7p,
           COALESCE(CAST(LAG(s.r, 1) OVER w AS DOUBLE), CAST(SUM(s.r) OVER a AS DOUBLE) / COUNT(*) OVER a) AS l1r,
           COALESCE(CAST(LAG(s.r, 7) OVER w AS DOUBLE), CAST(SUM(s.r) OVER a AS DOUBLE) / COUNT(*) OVER a) AS l7r
    FROM s
    LEFT JOIN y ON y.d = s.report_date
    LEFT JOIN o ON o.d = s.report_date
    WINDOW w AS (ORDER BY s.report_date), a AS ()
), t AS (
    SELECT * FROM f WHERE report_date BETWEEN DATE '2014-07-01' AND DATE '2014-08-31'
), cov AS (
    SELECT 'purchase' AS target,
          [[covar_pop(l1p, l1p), covar_pop(l1p, l7p), covar_pop(l1p, yld), covar_pop(l1p, onr), covar_pop(l1p, p)],
          [covar_pop(l7p, l1p), covar_pop(l7p, l7p), covar_pop(l7p, yld), covar_pop(l7p, onr), covar_pop(l7p, p)],
          [covar_pop(yld, l1p), covar_pop(yld, l7p), covar_pop(yld, yld), covar_pop(yld, onr), covar_pop(yld, p)],
          [covar_pop(onr, l1p), covar_pop(onr, l7p), covar_pop(onr, yld), covar_pop(onr, onr), covar_pop(onr, p)]] AS a,
          [avg(l1p), avg(l7p), avg(yld), avg(onr)] AS xbar, avg(p) AS ybar
    FROM t
    UNION ALL
    SELECT 'redeem' AS target,
          [[covar_pop(l1p, l1p), covar_pop(l1p, l7p), covar_pop(l1p, yld), covar_pop(l1p, onr), covar_pop(l1p, r)],
          [covar_pop(l7p, l1p), covar_pop(l7p, l7p), covar_pop(l7p, yld), covar_pop(l7p, onr), covar_pop(l7p, r)],
          [covar_pop(yld, l1p), covar_pop(yld, l7p), covar_pop(yld, yld), covar_pop(yld, onr), covar_pop(yld, r)],
          [covar_pop(onr, l1p), covar_pop(onr, l7p), covar_pop(onr, yld), covar_pop(onr, onr), covar_pop(onr, r)]] AS a,
          [avg(l1p), avg(l7p), avg(yld), avg(onr)] AS xbar, avg(r) AS ybar
    FROM t
), gj(target, k, a, xbar, ybar) AS (
    SELECT target, 0, a, xbar, ybar FROM cov
    UNION ALL
    SELECT target, k + 1,
           list_transform(range(1, 5), lambda i: CASE WHEN i = k + 1
                THEN list_transform(a[k + 1], lambda v: v / a[k + 1][k + 1])
                ELSE list_transform(range(1, 6), lambda j: a[i][j] - a[i][k + 1] / a[k + 1][k + 1] * a[k + 1][j]) END),
           xbar, ybar
    FROM gj WHERE k < 4
), coef AS (
    SELECT target, list_transform(range(1, 5), lambda i: a[i][5]) AS b,
           ybar - (a[1][5] * xbar[1] + a[2][5] * xbar[2] + a[3][5] * xbar[3] + a[4][5] * xbar[4]) AS b0
    FROM gj WHERE k = 4
)
SELECT target, 'intercept' AS term, b0 AS coefficient FROM coef
UNION ALL SELECT target, 'lag1_purchase', b[1] FROM coef
UNION ALL SELECT target, 'lag7_purchase', b[2] FROM coef
UNION ALL SELECT target, 'mfd_daily_yield', b[3] FROM coef
UNION ALL SELECT target, 'Interest_O_N', b[4] FROM coef
