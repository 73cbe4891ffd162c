SELECT coalesce(gender, 'NA') AS gender, count(*) FILTER (is_churn = 0) AS retained,
       count(*) FILTER (is_churn = 1) AS churned
FROM churn_labels
LEFT JOIN members USING (msno)
GROUP BY 1
