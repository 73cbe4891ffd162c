-- The answered predictions for labelled users.
SELECT *, (probability > 0.5)::INTEGER AS prediction
FROM served_predictions
JOIN churn_labels USING (msno)
WHERE probability IS NOT NULL
