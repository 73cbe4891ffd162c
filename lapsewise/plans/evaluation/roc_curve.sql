SELECT DISTINCT model_version, probability AS threshold,
       (sum(is_churn) OVER falling)::BIGINT AS tp, (sum(1 - is_churn) OVER falling)::BIGINT AS fp,
       sum(is_churn) OVER falling / nullif(churn_rows, 0) AS tpr,
       sum(1 - is_churn) OVER falling / nullif(retained_rows, 0) AS fpr, auc
FROM {judged_predictions}
JOIN {exact_roc_auc} USING (model_version)
WINDOW falling AS (PARTITION BY model_version ORDER BY probability DESC)
