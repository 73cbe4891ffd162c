WITH measured AS (
    SELECT measure, is_churn, x
    FROM (SELECT is_churn, count(*)::DOUBLE AS log_count, avg(total_secs) AS total_secs,
                 avg(num_unq) AS num_unq, avg(num_100) AS num_100
          FROM user_logs_v2
          JOIN churn_labels USING (msno)
          GROUP BY msno, is_churn)
    UNPIVOT (x FOR measure IN (log_count, total_secs, num_unq, num_100))
    WHERE measure = 'log_count' OR x < CASE WHEN measure = 'total_secs' THEN 10000 ELSE 100 END),
boxed AS (
    SELECT *, quantile_cont(x, 0.25) OVER box AS q1, quantile_cont(x, 0.5) OVER box AS median_value,
           quantile_cont(x, 0.75) OVER box AS q3,
           x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS is_inside
    FROM measured
    WINDOW box AS (PARTITION BY measure, is_churn))
SELECT measure, is_churn, count(*) AS users, min(x) FILTER (is_inside) AS low_whisker,
       q1, median_value, q3, max(x) FILTER (is_inside) AS high_whisker,
       count(*) FILTER (NOT is_inside) AS outliers
FROM boxed
GROUP BY measure, is_churn, q1, median_value, q3
