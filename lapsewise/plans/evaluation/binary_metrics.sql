SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy, tp / greatest(tp + fp, 1) AS churn_precision,
       tp / greatest(tp + fn, 1) AS churn_recall, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM (SELECT model_version,
             count(*) FILTER (is_churn = 1 AND prediction = 1) AS tp,
             count(*) FILTER (is_churn = 0 AND prediction = 1) AS fp,
             count(*) FILTER (is_churn = 1 AND prediction = 0) AS fn,
             count(*) FILTER (is_churn = 0 AND prediction = 0) AS tn
      FROM {judged_predictions}
      GROUP BY model_version)
