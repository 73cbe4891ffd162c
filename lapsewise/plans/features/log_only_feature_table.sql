SELECT * EXCLUDE (date_first)
FROM churn_labels
JOIN {log_features} USING (msno)
WHERE msno IN (SELECT msno FROM members)
