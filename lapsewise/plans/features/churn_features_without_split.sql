-- The compact feature table but for its random split, with the 45 method flags as one list.
SELECT msno, city, bd, (DATE '2017-02-01' - registered_on)::INTEGER AS registration_length,
       always_auto_renew AS feature_autorenew, discount_mean AS feature_discount_mean, is_churn,
       listening.* EXCLUDE (msno),
       [list_contains(payment_methods, id)::INTEGER FOR id IN range(1, 46)] AS method_flags
FROM {dated_members}
JOIN {label_by_window} USING (msno)
JOIN {payment_summary} USING (msno)
JOIN (SELECT msno,
             trunc(avg(COLUMNS('^num_(?:25|50|75|985|unq)')))::BIGINT AS "avg_\0",
             sum(COLUMNS('^num_(?:25|50|75|985|unq)'))::BIGINT AS "sum_\0"
      FROM user_logs
      GROUP BY msno
      HAVING min(log_date) <= 20160301) listening USING (msno)
WHERE city IS NOT NULL AND bd IS NOT NULL AND registered_via IS NOT NULL
  AND registered_on IS NOT NULL
