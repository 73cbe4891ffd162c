SELECT * FROM churn_labels JOIN user_logs_v2 USING (msno)
