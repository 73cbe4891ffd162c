SELECT msno, CASE WHEN is_churn = 0 THEN 'Retained' ELSE 'Churned' END AS status,
       count(log_date) AS log_count, avg(COLUMNS('^num_.*|^total_secs')) AS "\0_mean"
FROM churn_labels
LEFT JOIN {logs_in_range} USING (msno)
WHERE msno IN (SELECT msno FROM members)
  AND msno IN (SELECT msno FROM {dated_logs} WHERE played_on < DATE '2016-01-01')
GROUP BY msno, is_churn
