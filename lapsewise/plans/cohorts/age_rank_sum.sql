-- The rank-sum test of age but for its p-value.
WITH ranked AS (
    SELECT is_churn, (rank() OVER (ORDER BY bd) + count(*) OVER (ORDER BY bd)) / 2 AS mean_rank,
           count(*) OVER (PARTITION BY bd) AS tied
    FROM members
    JOIN churn_labels USING (msno)
    WHERE bd > 0 AND bd < 100),
sums AS (
    SELECT count(*) FILTER (is_churn = 1) AS a, count(*) FILTER (is_churn = 0) AS b, count(*) AS n,
           coalesce(sum(is_churn * mean_rank), 0) - a * (a + 1) / 2 AS w, sum(tied * tied - 1) AS t
    FROM ranked)
SELECT a AS churners, b AS retained, w,
       (w - a * b / 2 + 0.5)
           / nullif(sqrt(a * b / 12 * (n + 1 - t / nullif(n * (n - 1), 0))), 0) AS z
FROM sums
