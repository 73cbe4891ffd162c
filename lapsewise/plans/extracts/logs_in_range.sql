SELECT * EXCLUDE (played_on) REPLACE (played_on AS log_date)
FROM {dated_logs}
WHERE played_on BETWEEN DATE '2017-01-01' AND DATE '2017-01-31'
