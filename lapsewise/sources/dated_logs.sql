-- The logs, with the date also as a real date (played_on) or null.
SELECT *,
       CASE WHEN log_date BETWEEN 10000101 AND 99991231
            THEN try_strptime(log_date::VARCHAR, '%Y%m%d')::DATE END AS played_on
FROM user_logs
