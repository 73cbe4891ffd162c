SELECT * EXCLUDE (registration_init_time, date_first, transaction_date_first),
       CASE WHEN membership_days = 0 THEN 1 ELSE least(date_count / membership_days, 1) END
           AS listen_member_pct,
       (transaction_date_first - registration_init_time)::INTEGER AS register_member_sub,
       CASE WHEN register_days != 0 THEN least(membership_days / register_days, 1)
            WHEN register_days = 0 AND membership_days > 0 THEN 1 END AS member_register_pct
FROM {member_features}
JOIN {log_features} USING (msno)
JOIN {transaction_features} USING (msno)
