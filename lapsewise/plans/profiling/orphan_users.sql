SELECT table_name, msno, count(*) AS row_count
FROM (SELECT 'churn_labels' AS table_name, msno FROM churn_labels
      UNION ALL SELECT 'payments', msno FROM payments
      UNION ALL SELECT 'payments_v2', msno FROM payments_v2
      UNION ALL SELECT 'user_logs', msno FROM user_logs
      UNION ALL SELECT 'user_logs_v2', msno FROM user_logs_v2)
WHERE msno NOT IN (SELECT msno FROM members)
GROUP BY table_name, msno
