SELECT model_version, count(*) AS scored_rows,
       avg(-ln(least(greatest(abs(1 - is_churn - probability), 1e-15), 1 - 1e-15))) AS log_loss
FROM {judged_predictions}
GROUP BY model_version
