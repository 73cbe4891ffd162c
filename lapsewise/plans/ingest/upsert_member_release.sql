WITH stored AS (
    SELECT msno, city, bd, gender, registered_via, registered_on AS registration_init_time
    FROM {dated_members}),
delivered AS (
    SELECT msno, city, bd, gender, registered_via, registration_init_time
    FROM {ingest_member_files}
    QUALIFY row_number() OVER (PARTITION BY msno ORDER BY line_id DESC) = 1),
changed AS (SELECT * FROM delivered EXCEPT SELECT * FROM stored)
SELECT *, CASE WHEN msno IN (SELECT msno FROM stored) THEN 'updated' ELSE 'inserted' END AS outcome
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM stored WHERE msno NOT IN (SELECT msno FROM changed)
