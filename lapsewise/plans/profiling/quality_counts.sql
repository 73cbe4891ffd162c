WITH checks AS (
    SELECT 'members' AS table_name, *
    FROM (SELECT COLUMNS(* EXCLUDE (registered_on)) IS NULL AS "null_\0",
                 registration_init_time IS NOT NULL AND registered_on IS NULL
                     AS bad_registration_init_time,
                 bd NOT BETWEEN 1 AND 100 AS bad_age, gender = '' AS empty_gender
          FROM {dated_members})
    UNPIVOT INCLUDE NULLS (fails FOR rule_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'payments', *
    FROM (SELECT COLUMNS(* EXCLUDE (release_no, made, expires, discount, is_complete)) IS NULL
                     AS "null_\0",
                 transaction_date IS NOT NULL AND made IS NULL AS bad_transaction_date,
                 membership_expire_date IS NOT NULL AND expires IS NULL
                     AS bad_membership_expire_date,
                 discount < 0 AS overpaid
          FROM {dated_payments}
          WHERE release_no = 1)
    UNPIVOT INCLUDE NULLS (fails FOR rule_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'user_logs', *
    FROM (SELECT COLUMNS(* EXCLUDE (played_on)) IS NULL AS "null_\0",
                 log_date IS NOT NULL AND played_on IS NULL AS bad_log_date,
                 abs(total_secs) > 1e10 AS junk_seconds
          FROM {dated_logs})
    UNPIVOT INCLUDE NULLS (fails FOR rule_name IN (COLUMNS(*))))
SELECT table_name, rule_name, count(*) FILTER (fails) AS failed_rows, count(*) AS total_rows
FROM checks
GROUP BY table_name, rule_name
