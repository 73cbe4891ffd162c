SELECT registered_via, payment_method_id, is_auto_renew, count(*) AS payment_rows,
       quantile_cont(level, 0.25) AS q1, quantile_cont(level, 0.5) AS median_level,
       quantile_cont(level, 0.75) AS q3
FROM (SELECT msno, dense_rank() OVER (ORDER BY count(*))::DOUBLE AS level
      FROM user_logs
      GROUP BY msno)
JOIN payments USING (msno)
JOIN churn_labels USING (msno)
JOIN members USING (msno)
WHERE bd > 10 AND bd < 100 AND registered_via != 13 AND payment_method_id IS NOT NULL
  AND is_auto_renew IS NOT NULL
GROUP BY registered_via, payment_method_id, is_auto_renew
