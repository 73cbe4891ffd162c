SELECT msno, is_churn, city, bd, CASE WHEN gender != '' THEN gender ELSE 'Unknown' END AS gender,
       registered_via, registered_on AS registration_init_time,
       (DATE '2017-01-31' - registered_on)::INTEGER AS register_days
FROM {dated_members}
JOIN churn_labels USING (msno)
