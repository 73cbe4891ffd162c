WITH cells AS (
    SELECT 'members' AS table_name, *
    FROM (SELECT COLUMNS(* EXCLUDE (msno, gender))::DOUBLE FROM members)
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'payments', *
    FROM (SELECT COLUMNS(* EXCLUDE (msno))::DOUBLE FROM payments)
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'user_logs', *
    FROM (SELECT COLUMNS(* EXCLUDE (msno))::DOUBLE FROM user_logs)
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*))))
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(x) AS null_count,
       min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median_value,
       avg(x) AS mean_value, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM cells
GROUP BY table_name, column_name
