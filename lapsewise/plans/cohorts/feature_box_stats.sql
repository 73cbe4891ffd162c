WITH boxed AS (
    SELECT *, quantile_cont(x, 0.25) OVER box AS q1, quantile_cont(x, 0.5) OVER box AS median_value,
           quantile_cont(x, 0.75) OVER box AS q3,
           x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS is_inside
    FROM {numeric_feature_cells}
    WHERE x IS NOT NULL
    WINDOW box AS (PARTITION BY feature, is_churn))
SELECT feature, is_churn, count(*) AS users, min(x) FILTER (is_inside) AS low_whisker,
       q1, median_value, q3, max(x) FILTER (is_inside) AS high_whisker,
       count(*) FILTER (NOT is_inside) AS outliers
FROM boxed
GROUP BY feature, is_churn, q1, median_value, q3
