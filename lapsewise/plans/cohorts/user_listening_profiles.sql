SELECT msno, is_churn, count(*) AS log_count, avg(COLUMNS('^(?:num_.*|total_secs)')) AS "\0_mean"
FROM user_logs_v2
JOIN churn_labels USING (msno)
GROUP BY msno, is_churn
