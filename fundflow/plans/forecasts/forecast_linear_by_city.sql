-- Per city, the recursive forecast with models pooled over all city-days.
WITH RECURSIVE l AS (
    SELECT p.city, CASE WHEN regexp_full_match(trim(b.report_date), '[0-9]{8}') THEN CAST(try_strptime(trim(b.report_date), '%Y%m%d') AS DATE) END AS d, b.total_purchase_amt, b.total_redeem_amt
    FROM user_balance b JOIN user_profile p ON p.user_id = b.user_id
    WHERE p.city IS NOT NULL
), keys AS (
    SELECT DISTINCT city FROM l WHERE d BETWEEN DATE '2013-07-01' AND DATE '2014-08-31'
), cal AS (
    SELECT city, CAST(unnest(generate_series(DATE '2013-07-01', DATE '2014-08-31', INTERVAL 1 DAY)) AS DATE) AS report_date
    FROM keys
), tot AS (
    SELECT city, d, SUM(total_purchase_amt) AS p, SUM(total_redeem_amt) AS r
    FROM l WHERE d BETWEEN DATE '2013-07-01' AND DATE '2014-08-31' GROUP BY city, d
), s AS (
    SELECT cal.city, cal.report_date, CAST(COALESCE(tot.p, 0) AS BIGINT) AS p, CAST(COALESCE(tot.r, 0) AS BIGINT) AS r
    FROM cal LEFT JOIN tot ON cal.city = tot.city AND tot.d = cal.report_date
), y AS (
    SELECT CASE WHEN regexp_full_match(trim(mfd_date), '[0-9]{8}') THEN CAST(try_strptime(trim(mfd_date), '%Y%m%d') AS DATE) END AS d, mfd_daily_yield FROM mfd_day_share_interest
), o AS (
    SELECT CASE WHEN regexp_full_match(trim(mfd_date), '[0-9]{8}') THEN CAST(try_strptime(trim(mfd_date), '%Y%m%d') AS DATE) END AS d, Interest_O_N FROM mfd_bank_shibor
), f AS (
    SELECT s.city, s.report_date, CAST(s.p AS DOUBLE) AS p, CAST(s.r AS DOUBLE) AS r,
           COALESCE(y.mfd_daily_yield, 0.0) AS yld, COALESCE(o.Interest_O_N, 0.0) AS onr,
           COALESCE(CAST(LAG(s.p, 1) OVER w AS DOUBLE), CAST(SUM(s.p) OVER a AS DOUBLE) / COUNT(*) OVER a) AS l1p,
           COALESCE(CAST(LAG(s.p, 7) OVER w AS DOUBLE), CAST(SUM(s.p) OVER a AS DOUBLE) / COUNT(*) OVER a) AS l7p,
           COALESCE(CAST(LAG(s.r, 1) OVER w AS DOUBLE), CAST(SUM(s.r) OVER a AS DOUBLE) / COUNT(*) OVER a) AS l1r,
           COALESCE(CAST(LAG(s.r, 7) OVER w AS DOUBLE), CAST(SUM(s.r) OVER a AS DOUBLE) / COUNT(*) OVER a) AS l7r
    FROM s
    LEFT JOIN y ON y.d = s.report_date
    LEFT JOIN o ON o.d = s.report_date
    WINDOW w AS (PARTITION BY city ORDER BY s.report_date), a AS (PARTITION BY city)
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
), last AS (
    SELECT (SELECT arg_max(mfd_daily_yield, d) FILTER (WHERE mfd_daily_yield IS NOT NULL AND d <= DATE '2014-08-31') FROM y) AS yld,
           (SELECT arg_max(Interest_O_N, d) FILTER (WHERE Interest_O_N IS NOT NULL AND d <= DATE '2014-08-31') FROM o) AS onr
), fut AS (
    SELECT ROW_NUMBER() OVER (ORDER BY g.generate_series) AS i, CAST(g.generate_series AS DATE) AS report_date,
           (SELECT yld FROM last) AS yld, (SELECT onr FROM last) AS onr
    FROM generate_series(DATE '2014-09-01', DATE '2014-09-30', INTERVAL 1 DAY) g
), hist AS (
    SELECT city, list(p ORDER BY report_date) AS ps, list(r ORDER BY report_date) AS rs
    FROM f WHERE report_date > DATE '2014-08-31' - INTERVAL 7 DAY
    GROUP BY city
), cp AS (SELECT * FROM coef WHERE target = 'purchase'),
cr AS (SELECT * FROM coef WHERE target = 'redeem'),
step AS (
    SELECT fut.i, fut.yld, fut.onr,
           (SELECT b0 FROM cp) AS pb0, (SELECT b FROM cp) AS pb,
           (SELECT b0 FROM cr) AS rb0, (SELECT b FROM cr) AS rb
    FROM fut
),
rec(city, i, ps, rs, np, nr) AS (
    SELECT city, 0, ps, rs, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM hist
    UNION ALL
    SELECT city, i, list_append(ps, np), list_append(rs, nr), np, nr FROM (
        SELECT rec.city, rec.i + 1 AS i, rec.ps, rec.rs,
               step.pb0 + step.pb[1] * rec.ps[-1] + step.pb[2] * rec.ps[-7] + step.pb[3] * step.yld + step.pb[4] * step.onr AS np,
               step.rb0 + step.rb[1] * rec.ps[-1] + step.rb[2] * rec.ps[-7] + step.rb[3] * step.yld + step.rb[4] * step.onr AS nr
        FROM rec JOIN step ON step.i = rec.i + 1
    )
)
SELECT rec.city, fut.report_date, rec.np AS purchase, rec.nr AS redeem
FROM rec JOIN fut ON fut.i = rec.i
WHERE rec.i >= 1
