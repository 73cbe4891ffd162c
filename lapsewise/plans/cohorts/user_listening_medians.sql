SELECT msno, is_churn, quantile_cont(COLUMNS('^num_(.*)')::DOUBLE, 0.5) AS "med_\1",
       quantile_cont(total_secs, 0.5) FILTER (abs(total_secs) < 100000) AS med_secs
FROM user_logs
JOIN churn_labels USING (msno)
GROUP BY msno, is_churn
