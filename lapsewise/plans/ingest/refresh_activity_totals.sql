SELECT msno, min(log_date) AS first_log_date, count(*) AS user_log_entries,
       sum(COLUMNS('^num_.*'))::BIGINT AS "sum_\0", avg(COLUMNS('^num_.*')) AS "avg_\0"
FROM (SELECT * FROM user_logs UNION ALL BY NAME SELECT * FROM user_logs_v2)
GROUP BY msno
HAVING min(log_date) <= 20160301
