SELECT model_version, count(*) AS batches, avg(2 * p * r / (p + r + 1e-7)) AS mean_f1
FROM (SELECT model_version,
             sum(is_churn * prediction) / (sum(prediction) + 1e-7) AS p,
             sum(is_churn * prediction) / (sum(is_churn) + 1e-7) AS r
      FROM {judged_predictions}
      GROUP BY model_version, batch_id)
GROUP BY model_version
