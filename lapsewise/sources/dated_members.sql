-- The members, with the registration also as a real date (registered_on) or null.
SELECT *,
       CASE WHEN registration_init_time BETWEEN 10000101 AND 99991231
            THEN try_strptime(registration_init_time::VARCHAR, '%Y%m%d')::DATE END AS registered_on
FROM members
