-- The churn rates by number of log rows but for their intervals.
SELECT log_rows, count(*) AS all_users, count(is_churn) AS users,
       count(*) FILTER (is_churn = 1) AS churners, 100 * avg(is_churn) AS churn_pct
FROM (SELECT msno, count(*) AS log_rows FROM user_logs GROUP BY msno)
LEFT JOIN churn_labels USING (msno)
GROUP BY log_rows
