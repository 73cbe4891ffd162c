WITH measured AS (
    SELECT city, bd::DOUBLE AS x FROM members WHERE bd > 10 AND bd < 100 AND city IS NOT NULL),
boxed AS (
    SELECT *, quantile_cont(x, 0.25) OVER box AS q1, quantile_cont(x, 0.5) OVER box AS median_value,
           quantile_cont(x, 0.75) OVER box AS q3,
           x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS is_inside
    FROM measured
    WINDOW box AS (PARTITION BY city))
SELECT city, count(*) AS users, min(x) FILTER (is_inside) AS low_whisker,
       q1, median_value, q3, max(x) FILTER (is_inside) AS high_whisker,
       count(*) FILTER (NOT is_inside) AS outliers,
       row_number() OVER (ORDER BY median_value DESC, city) AS age_rank
FROM boxed
GROUP BY city, q1, median_value, q3
