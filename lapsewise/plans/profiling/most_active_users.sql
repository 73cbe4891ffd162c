SELECT msno, row_number() OVER (ORDER BY log_rows DESC, msno)::INTEGER AS activity_rank, log_rows,
       city, bd, gender, registered_via, registration_init_time
FROM (SELECT msno, count(*) AS log_rows FROM user_logs GROUP BY msno)
LEFT JOIN members USING (msno)
QUALIFY activity_rank <= 1000
