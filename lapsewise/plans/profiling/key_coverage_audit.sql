WITH ids AS (
    SELECT 'members' AS table_name, msno FROM members
    UNION ALL SELECT 'churn_labels', msno FROM churn_labels
    UNION ALL SELECT 'payments', msno FROM payments
    UNION ALL SELECT 'payments_v2', msno FROM payments_v2
    UNION ALL SELECT 'user_logs', msno FROM user_logs
    UNION ALL SELECT 'user_logs_v2', msno FROM user_logs_v2),
per_user AS (
    SELECT table_name, msno, count(*) AS user_rows,
           msno NOT IN (SELECT msno FROM members) AS is_orphan
    FROM ids
    GROUP BY table_name, msno)
SELECT table_name, sum(user_rows)::BIGINT AS row_count, count(*) AS users,
       count(*) FILTER (is_orphan) AS orphan_users,
       sum(user_rows * is_orphan::INTEGER)::BIGINT AS orphan_rows,
       count(is_churn) AS labelled_users,
       (SELECT count(*) FROM churn_labels) - count(is_churn) AS labelled_absent,
       avg(is_churn) AS churn_share
FROM per_user
LEFT JOIN churn_labels USING (msno)
GROUP BY table_name
