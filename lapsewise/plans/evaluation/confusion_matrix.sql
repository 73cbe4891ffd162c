SELECT model_version, is_churn, prediction, count(*) AS row_count
FROM {judged_predictions}
GROUP BY ALL
