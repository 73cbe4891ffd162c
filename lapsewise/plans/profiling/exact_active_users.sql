-- Rows and exact distinct listeners per month and overall.
SELECT coalesce(strftime(played_on, '%Y-%m'), 'all') AS log_month, count(*) AS log_rows,
       count(DISTINCT msno) AS active_users
FROM {dated_logs}
WHERE played_on IS NOT NULL
GROUP BY ROLLUP (strftime(played_on, '%Y-%m'))
