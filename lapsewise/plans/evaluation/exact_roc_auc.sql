-- Each served model's ROC area, from the churners' mean ranks.
SELECT model_version, sum(is_churn)::BIGINT AS churn_rows,
       sum(1 - is_churn)::BIGINT AS retained_rows,
       (sum(is_churn * mean_rank) - churn_rows * (churn_rows + 1) / 2)
           / nullif(churn_rows * retained_rows, 0) AS auc
FROM (SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank
      FROM {judged_predictions}
      WINDOW rising AS (PARTITION BY model_version ORDER BY probability))
GROUP BY model_version
