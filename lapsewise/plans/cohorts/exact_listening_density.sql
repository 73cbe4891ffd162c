-- The listening density with every user's kernel evaluated at every grid point.
WITH logged AS (
    SELECT is_churn, log10(med_secs) AS x FROM {user_listening_medians} WHERE med_secs > 0),
grid AS (
    SELECT point_no::INTEGER AS point_no, low + point_no * (high - low) / 511 AS log_secs
    FROM (SELECT min(x) AS low, max(x) AS high FROM logged), range(512) points(point_no)),
bandwidths AS (
    SELECT is_churn,
           0.9 * pow(count(*), -0.2) * least(
               stddev_samp(x), nullif(quantile_cont(x, 0.75) - quantile_cont(x, 0.25), 0) / 1.34
           ) AS bandwidth
    FROM logged
    GROUP BY is_churn
    HAVING count(DISTINCT x) > 1)
SELECT is_churn, point_no, log_secs, bandwidth,
       avg(exp(-pow((log_secs - x) / bandwidth, 2) / 2)) / bandwidth / sqrt(2 * pi()) AS density
FROM logged JOIN bandwidths USING (is_churn), grid
GROUP BY is_churn, point_no, log_secs, bandwidth
